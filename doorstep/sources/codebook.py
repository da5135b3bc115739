"""Codebook for the wide consumer file: flag values, codes and labels, in their defined order."""

from doorstep.functions.decode import Flag, flags

PERSON_KEY = "recd_luid"
PERSONA_COLUMN = "persona_code"
STATE_COLUMN = "stat_abbr"
HOME_VALUE_COLUMN = "rc_estimated_home_value_range_"
FINANCIAL_HEALTH_COLUMN = "fin_ability_to_pay"

GENDER = flags("Y", {"pdm_gender_male": "M", "pdm_gender_female": "F"})
SECOND_PERSON_GENDER_COLUMN = "person_rc_gndr_gndr_2"

# Maps age flag columns to (age, age bucket), with narrow ranges before broad ones.
AGE_RANGES = {
    "age_range_9599": (97, 7),
    "age_range_9094": (92, 7),
    "age_range_8589": (87, 7),
    "age_range_8084": (82, 7),
    "age_range_7579": (77, 7),
    "age_range_7074": (72, 6),
    "age_range_6569": (67, 6),
    "age_range_5559": (57, 5),
    "age_range_5054": (52, 4),
    "age_range_4549": (47, 4),
    "age_range_4044": (42, 3),
    "age_range_3539": (37, 3),
    "age_range_3034": (32, 2),
    "age_range_2529": (27, 2),
    "age_range_2124": (23, 1),
    "age_range_1924": (22, 1),
    "age_range_1820": (19, 1),
    "age_range_55_64": (60, 5),
    "age_range_45_54": (50, 4),
    "age_range_35_44": (40, 3),
    "age_range_2534": (30, 2),
    "age_range_18_24": (21, 1),
    "age_range_65plus": (75, 7),
    "age_range_75": (80, 7),
    "age_range_35_54": (45, 4),
    "age_range_25_49": (37, 3),
    "age_range_18_49": (34, 3),
    "age_range_18_39": (29, 2),
    "age_range_18_34": (26, 2),
}

EDUCATION = flags(
    "Y",
    {
        "pdm_education_04_grad_degree": "Graduate",
        "pdm_education_03_bach_degree": "College",
        "pdm_education_02_some_college": "Some College",
        "pdm_education_01_high_school_diploma": "High School",
        "pdm_education_05_less_than_hs": "High School",
    },
)
MARITAL_STATUS = flags("Y", {"pdm_married": "Married", "pdm_single": "Single"})
NUMBER_OF_CHILDREN = flags("A", {"mom_2child_hh": "2+", "mom_1chld_hh": "1"})

# Letter code lookups, each listed after its source columns. A second column describes the second person.
ETHNICITY_COLUMNS = ("person__rc_ethnic___group_1", "person__rc_ethnic___group_2")
ETHNICITIES = {
    "A": "African American",
    "B": "Southeast Asian",
    "C": "South Asian",
    "D": "Central Asian",
    "E": "Mediterranean",
    "F": "Native American",
    "G": "Scandinavian",
    "H": "Polynesian",
    "I": "Middle Eastern",
    "J": "Jewish",
    "K": "Western European",
    "L": "Eastern European",
    "M": "Caribbean Non-Hispanic",
    "N": "East Asian",
    "O": "Hispanic",
}

OCCUPATION_COLUMNS = (
    "person__rc_person__occupation_1",
    "person__rc_person__occupation_2",
)
OCCUPATIONS = {
    "A": "Management",
    "B": "Technical",
    "C": "Professional",
    "D": "Sales",
    "E": "Office Administration",
    "F": "Blue Collar",
    "G": "Farmer",
    "H": "Other",
    "I": "Retired",
}

TITLE_COLUMN = "person_rc_person_title_1"
TITLES = {
    "A": "Chief Level Executive",
    "B": "Executive/Management",
    "C": "Finance",
    "D": "IT/Technical",
    "E": "Marketing",
    "F": "Owner",
    "G": "Professional/Sales",
    "H": "Other Business Exec",
}

HOME_OWNERSHIP_COLUMN = "rc_homeowner_combined_homeownerrenter"
HOME_OWNERSHIP = {"A": "Homeowner", "B": "Renter"}

# Maps income codes to (dollars per year, bucket).
INCOME_COLUMN = "fin_fla_income"
INCOMES = {
    "A": (13_000, 1),
    "B": (30_000, 2),
    "C": (42_500, 3),
    "D": (62_500, 4),
    "E": (87_500, 5),
    "F": (125_000, 6),
    "G": (175_000, 7),
}

# Maps net worth codes to (dollars, bucket).
NET_WORTH_COLUMN = "cfinet_asset_score"
NET_WORTHS = {
    "A": (7_500_000, "I"),
    "B": (3_750_000, "I"),
    "C": (1_750_000, "I"),
    "D": (875_000, "I"),
    "E": (625_000, "I"),
    "F": (375_000, "H"),
    "G": (175_000, "G"),
    "H": (87_500, "F"),
    "I": (62_500, "F"),
    "J": (37_500, "E"),
    "K": (12_500, "D"),
}

# Maps spend level columns (Low, Medium, High or Top) to their category.
SPEND_LEVELS = {
    "consumerspend_clothing": "Clothing",
    "consumerspend_dining_out": "Dining",
    "consumerspend_travel": "Travel",
    "consumerspend_entertainment": "Entertainment",
    "consumerspend_electronics": "Electronics",
    "consumerspend_donations": "Donations",
    "consumerspend_education": "Education",
    "consumerspend_home_furnishings": "Home Furnishings",
    "consumerspend_jewelry": "Jewelry",
}

# Maps spend estimate columns (dollars per year, as strings) to their output column name.
SPEND_ESTIMATES = {
    "rc_dse_discretionary_spend_estimate": "total_discretionary_spend",
    "rc_dse_apparel": "dse_apparel",
    "rc_dse_dine_out": "dse_dining",
    "rc_dse_entertainment": "dse_entertainment",
    "rc_dse_education": "dse_education",
    "rc_dse_donation": "dse_donations",
    "rc_dse_furnishings": "dse_furnishings",
    "rc_dse_reading": "dse_reading",
    "rc_dse_personal": "dse_personal",
}

SHOPPING_FREQUENCY = flags(
    "Y",
    {
        "trx_instore_transactors_frequent_spenders": "Frequent In-Store",
        "trx_online_transactors_frequent_spenders": "Frequent Online",
    },
)
COUPON_USER = Flag("rc_buyer_coupon_users", "A")
CORD_CUTTER = Flag("rc_obm_cordcuttersv1", "Y")

# List-valued attributes. Each flag that is set adds its label to the list.
LISTS = {
    "child_age_group": flags(
        "A",
        {
            "mom_0_3yrs_hh": "0-3",
            "mom_4_6yrs_hh": "4-6",
            "mom_tween_hh": "Tween",
            "mom_teen_hh": "Teen",
        },
    ),
    "general_interests": flags(
        "A",
        {
            "rc_actint_arts_and_crafts": "Arts & Crafts",
            "rc_actint_audio_book_listener": "Audio Books",
            "rc_actint_book_reader": "Reading",
            "rc_actint_cat_owners": "Cat Owner",
            "rc_actint_coffee_connoisseurs": "Coffee",
            "rc_actint_cultural_arts": "Cultural Arts",
            "rc_actint_dog_owners": "Dog Owner",
            "rc_actint_do_it_yourselfers": "DIY",
            "rc_actint_e_book_reader": "E-Books",
            "rc_actint_fitness_enthusiast": "Fitness",
            "rc_actint_gourmet_cooking": "Gourmet Cooking",
            "rc_actint_healthy_living": "Healthy Living",
            "rc_actint_home_improvement_spenders": "Home Improvement",
            "rc_actint_music_download": "Music Download",
            "rc_actint_music_streaming": "Music Streaming",
            "rc_actint_outdoor_enthusiast": "Outdoors",
            "rc_actint_pet_enthusiast": "Pets",
            "rc_actint_photography": "Photography",
            "rc_actintvideo_gamer": "Video Games",
            "rc_actint_wine_lovers": "Wine",
            "rc_hobbies_gardening": "Gardening",
        },
    ),
    "sports_interests": flags(
        "A",
        {
            "rc_actint_avid_runners": "Running",
            "rc_actint_boating": "Boating",
            "rc_actint_fishing": "Fishing",
            "rc_actint_hunting_enthusiasts": "Hunting",
            "rc_actintmlb_enthusiast": "MLB",
            "rc_actintnascar_enthusiast": "NASCAR",
            "rc_actintnba_enthusiast": "NBA",
            "rc_actintnfl_enthusiast": "NFL",
            "rc_actintnhl_enthusiast": "NHL",
            "rc_actintpga_tour_enthusiast": "Golf/PGA",
            "rc_actintplay_golf": "Golf",
            "rc_actint_plays_hockey": "Hockey",
            "rc_actint_plays_soccer": "Soccer",
            "rc_actint_plays_tennis": "Tennis",
            "rc_actint_snow_sports": "Snow Sports",
            "rc_actint_sports_enthusiast": "Sports General",
            "rc_actintcanoeingkayaking": "Canoeing/Kayaking",
        },
    ),
    "reading_interests": flags(
        "A",
        {
            "rc_actint_book_reader": "Books",
            "rc_actint_e_book_reader": "E-Books",
            "rc_actint_audio_book_listener": "Audio Books",
            "rc_actint_digital_magazinenewspapers_buyers": "Digital Magazines",
        },
    ),
    "travel_interests": flags(
        "A",
        {
            "rc_lifestyle_high_frequency_business_traveler": "Business Travel",
            "rc_lifestyle_high_frequency_cruise_enthusiast": "Cruises",
            "rc_lifestyle_high_frequency_domestic_vacationer": "Domestic Vacation",
            "rc_lifestyle_high_frequency_foreign_vacationer": "Foreign Vacation",
            "rc_lifestyle_frequent_flyer_program_member": "Frequent Flyer",
            "rc_lifestyle_hotel_guest_loyalty_program": "Hotel Loyalty",
            "rc_actint_amusement_park_visitors": "Amusement Parks",
            "rc_actint_zoo_visitors": "Zoos",
        },
    ),
    "vehicle_makes": flags(
        "Y",
        {
            "auto_seg_own_ford": "Ford",
            "auto_seg_own_chevrolet": "Chevrolet",
            "auto_seg_own_toyota": "Toyota",
            "auto_seg_own_honda": "Honda",
            "auto_seg_own_nissan": "Nissan",
            "auto_seg_own_jeep": "Jeep",
            "auto_seg_own_gmc": "GMC",
            "auto_seg_own_hyundai": "Hyundai",
            "auto_seg_own_kia": "Kia",
            "auto_seg_own_subaru": "Subaru",
            "auto_seg_own_bmw": "BMW",
            "auto_seg_own_mercedes_benz": "Mercedes-Benz",
            "auto_seg_own_lexus": "Lexus",
            "auto_seg_own_audi": "Audi",
            "auto_seg_own_mazda": "Mazda",
            "auto_seg_own_volkswagen": "Volkswagen",
            "auto_seg_own_dodge": "Dodge",
            "auto_seg_own_ram": "Ram",
            "auto_seg_own_chrysler": "Chrysler",
            "auto_seg_own_buick": "Buick",
            "auto_seg_own_cadillac": "Cadillac",
            "auto_seg_own_acura": "Acura",
            "auto_seg_own_infiniti": "Infiniti",
            "auto_seg_own_lincoln": "Lincoln",
            "auto_seg_own_volvo": "Volvo",
            "auto_seg_own_tesla": "Tesla",
            "auto_seg_own_porsche": "Porsche",
            "auto_seg_own_land_rover": "Land Rover",
        },
    ),
    "vehicle_styles": flags(
        "Y",
        {
            "auto_seg_own_car": "Car",
            "auto_seg_own_suv_cuv": "SUV/CUV",
            "auto_seg_own_suv": "SUV",
            "auto_seg_own_cuv": "CUV",
            "auto_seg_own_truck": "Truck",
            "auto_seg_own_van_minivan": "Van/Minivan",
            "auto_seg_own_minivan": "Minivan",
            "auto_seg_own_sports_car": "Sports Car",
        },
    ),
    "vehicle_class": flags(
        "Y",
        {
            "auto_seg_own_luxury_car": "Luxury Car",
            "auto_seg_own_luxury_suv": "Luxury SUV",
            "auto_seg_own_luxury_cuv": "Luxury CUV",
            "auto_seg_own_midsize_car": "Midsize Car",
            "auto_seg_own_comp_car": "Compact Car",
            "auto_seg_own_full_size_car": "Full Size Car",
            "auto_seg_own_full_size_truck": "Full Size Truck",
            "auto_seg_own_full_size_suv": "Full Size SUV",
        },
    ),
    "fuel_code": flags(
        "Y",
        {
            "own_electric_y": "Electric",
            "own_hybrid_y": "Hybrid",
            "auto_seg_own_alt_fuel_car": "Alt Fuel",
        },
    ),
    "credit_card_info": flags(
        "A",
        {
            "rc_financial_credit_card_user": "Credit Card User",
            "rc_financial_premium_credit_card_user": "Premium Card",
            "rc_financial_corporate_credit_card_user": "Corporate Card",
            "rc_financial_debit_card_user": "Debit Card",
            "rc_financial_store_credit_card_user": "Store Card",
            "rc_financial_major_credit_card_user": "Major Card",
        },
    ),
    "investment_type": flags(
        "A",
        {
            "rc_invest_active_investor": "Active Investor",
            "rc_invest_brokerage_account_owner": "Brokerage Account",
            "rc_invest_mutual_fund_investor": "Mutual Funds",
            "rc_investhave_retirement_plan": "Retirement Plan",
            "rc_investonline_trading": "Online Trading",
        },
    ),
    "categories_purchased": flags(
        "Y",
        {
            "trx_apparel_spenders": "Apparel",
            "trx_apparel_high_spenders": "Apparel (High)",
            "trx_pets_and_animals_spenders": "Pets",
            "trx_pets_and_animals_high_spenders": "Pets (High)",
            "trx_food_snacks_beverages_spenders": "Food & Beverages",
            "trx_food_snacks_beverages_high_spenders": "Food & Beverages (High)",
            "trx_health_and_nutrition_spenders": "Health & Nutrition",
            "trx_health_and_nutrition_high_spenders": "Health & Nutrition (High)",
            "trx_cosmetics_and_beauty_products_spenders": "Cosmetics & Beauty",
            "trx_cosmetics_and_beauty_products_high_spenders": "Cosmetics & Beauty (High)",
            "trx_home_improvement_spenders": "Home Improvement",
            "trx_home_improvement_high_spenders": "Home Improvement (High)",
            "trx_home_decor_and_linens_spenders": "Home Decor",
            "trx_gardening_outdoor_decor_spenders": "Gardening & Outdoor",
            "trx_cooking_products_spenders": "Cooking Products",
            "trx_household_goods_domestics_spenders": "Household Goods",
            "trx_business_and_home_office_spenders": "Home Office",
            "trx_crafts_spenders": "Crafts",
            "trx_games_and_puzzles_spenders": "Games & Puzzles",
            "trx_jewelry_spenders": "Jewelry",
            "trx_booklovers_spenders": "Books",
            "trx_womens_fashion_spenders": "Womens Fashion",
            "trx_mens_apparel_and_accessories_spenders": "Mens Apparel",
            "trx_hobbies_spenders": "Hobbies",
            "trx_nutraceuticals_and_supplements_spenders": "Supplements",
        },
    ),
    "shopping_channels": flags(
        "Y", {"trx_instore_transactors": "In-Store", "trx_online_transactors": "Online"}
    ),
    "payment_methods": flags(
        "Y",
        {
            "trx_credit_card_high_spenders": "Credit Card (High)",
            "trx_credit_card_users": "Credit Card",
            "trx_cash_users": "Cash",
        },
    ),
    "app_services_used": flags(
        "Y",
        {
            "rc_rs_video_brand_netflix": "Netflix",
            "rc_rs_video_brand_hulu": "Hulu",
            "rc_rs_video_brand_hbo": "HBO",
            "rc_rs_video_brand_sling_tv": "Sling TV",
            "rc_rs_video_brand_vudu": "Vudu",
            "rc_rs_audio_brand_spotify": "Spotify",
            "rc_rs_audio_brand_pandora": "Pandora",
            "rc_rs_audio_brand_sirius_xm": "SiriusXM",
        },
    ),
    "networks_watched": (
        Flag("rc_rs_tv_brand_comcast", "Y", "Comcast"),
        Flag("rc_rs_tv_brand_directv", "Y", "DirecTV"),
        Flag("rc_rs_tv_brand_dish_network", "Y", "Dish Network"),
        Flag("rc_rs_tv_brand_spectrum", "Y", "Spectrum"),
        Flag("rc_rs_tv_brand_xfinity", "Y", "Xfinity"),
        Flag("rc_tvmovies_hbo_watcher", "A", "HBO"),
    ),
    "input_devices_used": (
        Flag("rc_buyer_laptop_owners", "A", "Laptop"),
        Flag("rc_buyer_tablet_owners", "A", "Tablet"),
        Flag("rc_compelect_apple_iphone_", "A", "iPhone"),
        Flag("rc_compelect_apple_mac_user", "A", "Mac"),
        Flag("rc_compelect_dell_computer_user", "A", "Dell PC"),
        Flag("tv_brand_samsung", "Y", "Samsung TV"),
        Flag("tv_brand_vizio", "Y", "Vizio TV"),
        Flag("tv_brand_lg", "Y", "LG TV"),
        Flag("tv_brand_sony", "Y", "Sony TV"),
    ),
    "genres_watched": flags(
        "A",
        {
            "rc_tvmovies_comedy_fan": "Comedy",
            "rc_tvmovies_drama_fan": "Drama",
            "rc_tvmovies_thriller_movie_buff": "Thriller",
            "rc_tvmoves_horror_movies": "Horror",
            "rc_tvmovies_scifi_movie_buff": "Sci-Fi",
            "rc_tvmovies_adventure_movies": "Adventure",
            "rc_tvmovies_drama_movies": "Drama Movies",
            "rc_tvmovies_docuforeign_movies": "Documentary/Foreign",
            "rc_tvmovies_family_films_": "Family",
            "rc_tvmovies_romantic_comedy_movies": "Romantic Comedy",
            "rc_tvmovies_cult_classic": "Cult Classic",
            "rc_tvmovies_reality_tv_shows": "Reality TV",
            "rc_tvmovies_game_shows": "Game Shows",
            "rc_tvmovies_tv_news": "News",
            "rc_tvmovies_tv_history_genre": "History",
            "rc_tvmovies_tv_animation_genre": "Animation",
        },
    ),
    "titles_watched": flags(
        "A",
        {
            "rc_tvmovies_top_chef_tv_": "Top Chef",
            "rc_tvmovies_talk_show_fan": "Talk Shows",
            "rc_tvmovies_grammy_watcher": "Grammy Awards",
            "rc_tvmovies_college_basketball_": "College Basketball",
            "rc_tvmovies_college_football": "College Football",
            "rc_tvmovies_female_tv_shows": "Female TV Shows",
            "rc__tvmovies__guy_shows_on_tv_v1": "Guy TV Shows",
        },
    ),
    "ad_behaviors": flags(
        "Y",
        {
            "tv_extreme_ad_avoider": "Extreme Ad Avoider",
            "tv_ad_avoider": "Ad Avoider",
            "tv_ad_acceptor": "Ad Acceptor",
        },
    ),
    "viewing_modes": flags(
        "Y",
        {
            "tv_solo_viewer": "Solo",
            "tv_cowatcher": "Co-Watcher",
            "tv_cowatching_children": "Co-Watching with Children",
            "tv_cowatching_no_children": "Co-Watching (No Children)",
        },
    ),
    "screen_sizes": flags(
        "Y", {"tv_small_screen": "Small", "tv_large_screen": "Large"}
    ),
}

AGES = flags("Y", {column: age for column, (age, _) in AGE_RANGES.items()})
AGE_BUCKETS = flags("Y", {column: bucket for column, (_, bucket) in AGE_RANGES.items()})

ALL_FLAGS = (
    *GENDER,
    *AGES,
    *EDUCATION,
    *MARITAL_STATUS,
    *NUMBER_OF_CHILDREN,
    *SHOPPING_FREQUENCY,
    COUPON_USER,
    CORD_CUTTER,
    *(flag for attribute_flags in LISTS.values() for flag in attribute_flags),
)

# All columns read by at least one job. The supplier's file may contain many more.
COLUMNS = (
    PERSON_KEY,
    PERSONA_COLUMN,
    STATE_COLUMN,
    HOME_VALUE_COLUMN,
    FINANCIAL_HEALTH_COLUMN,
    SECOND_PERSON_GENDER_COLUMN,
    *ETHNICITY_COLUMNS,
    *OCCUPATION_COLUMNS,
    TITLE_COLUMN,
    HOME_OWNERSHIP_COLUMN,
    INCOME_COLUMN,
    NET_WORTH_COLUMN,
    *SPEND_LEVELS,
    *SPEND_ESTIMATES,
    *dict.fromkeys(flag.column for flag in ALL_FLAGS),
)
