"""Natural-language synonyms for column values in the marts, separated by ``|``."""

SEXES = {
    "F": "female|females|woman|women|lady|ladies",
    "M": "male|males|man|men",
}
REPORTERS = {
    "physician": "physician|physicians|doctor|doctors",
    "pharmacist": "pharmacist|pharmacists",
    "other health professional": "other health professional|other health professionals|"
    "health professional|health professionals",
    "lawyer": "lawyer|lawyers|attorney|attorneys",
    "consumer or non-health professional": "consumer|consumers|non-health professional|"
    "non-health professionals",
}
REPORT_TYPES = {
    "true": "initial",
    "false": "follow-up|follow-ups|follow up|followup|followups",
}
RISK_TIERS = {
    tier: f"{tier}|{tier} risk|{tier}-risk|{tier} tier|{tier} risk tier|{tier}-risk tier"
    for tier in ("high", "medium", "low")
}
VITAL_STATUSES = {"false": "living|alive|still alive", "true": "deceased|dead|died"}
QUARTERS = {
    str(number): f"q{number}|{ordinal} quarter"
    for number, ordinal in enumerate(("first", "second", "third", "fourth"), start=1)
}
# ISO 3166 codes and English names of the countries that submit the most reports.
COUNTRIES = {
    "AR": "Argentina",
    "AT": "Austria",
    "AU": "Australia",
    "BE": "Belgium",
    "BR": "Brazil",
    "CA": "Canada",
    "CH": "Switzerland",
    "CN": "China",
    "CO": "Colombia",
    "DE": "Germany",
    "DK": "Denmark",
    "ES": "Spain",
    "FI": "Finland",
    "FR": "France",
    "GB": "United Kingdom|Great Britain|Britain|UK",
    "GR": "Greece",
    "IE": "Ireland",
    "IL": "Israel",
    "IN": "India",
    "IT": "Italy",
    "JP": "Japan",
    "KR": "South Korea",
    "MX": "Mexico",
    "NL": "Netherlands",
    "NO": "Norway",
    "NZ": "New Zealand",
    "PL": "Poland",
    "PT": "Portugal",
    "RU": "Russia",
    "SE": "Sweden",
    "TR": "Turkey",
    "US": "United States|USA",
    "ZA": "South Africa",
}
# Postal codes and names of the US states, the District of Columbia and Puerto Rico.
STATES = {
    "AK": "Alaska",
    "AL": "Alabama",
    "AR": "Arkansas",
    "AZ": "Arizona",
    "CA": "California",
    "CO": "Colorado",
    "CT": "Connecticut",
    "DC": "District of Columbia",
    "DE": "Delaware",
    "FL": "Florida",
    "GA": "Georgia",
    "HI": "Hawaii",
    "IA": "Iowa",
    "ID": "Idaho",
    "IL": "Illinois",
    "IN": "Indiana",
    "KS": "Kansas",
    "KY": "Kentucky",
    "LA": "Louisiana",
    "MA": "Massachusetts",
    "MD": "Maryland",
    "ME": "Maine",
    "MI": "Michigan",
    "MN": "Minnesota",
    "MO": "Missouri",
    "MS": "Mississippi",
    "MT": "Montana",
    "NC": "North Carolina",
    "ND": "North Dakota",
    "NE": "Nebraska",
    "NH": "New Hampshire",
    "NJ": "New Jersey",
    "NM": "New Mexico",
    "NV": "Nevada",
    "NY": "New York",
    "OH": "Ohio",
    "OK": "Oklahoma",
    "OR": "Oregon",
    "PA": "Pennsylvania",
    "PR": "Puerto Rico",
    "RI": "Rhode Island",
    "SC": "South Carolina",
    "SD": "South Dakota",
    "TN": "Tennessee",
    "TX": "Texas",
    "UT": "Utah",
    "VA": "Virginia",
    "VT": "Vermont",
    "WA": "Washington",
    "WI": "Wisconsin",
    "WV": "West Virginia",
    "WY": "Wyoming",
}
