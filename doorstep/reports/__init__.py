"""Reports on households, identities, segments and campaigns, and conversion attribution."""
