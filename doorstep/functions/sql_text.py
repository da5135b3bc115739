"""Quote identifiers and literals for generated SQL expressions."""


def quoted(name: str) -> str:
    """Quote an identifier so that it can safely contain hyphens, dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | None) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape ${name}, because Spark applies variable substitution even inside string literals.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    return str(value)
