"""Country spellings, the country-to-region map and contact-data masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Exact, whole-value recoding of party country spellings to the country
# table's names.  Every other value, NULL included, is kept.
COUNTRY_STANDARD_NAMES = {
    "UK": "United Kingdom",
    "USA": "United States",
    "Ireland": "Republic of Ireland",
}

# The country-to-region map used to infer missing regions: 161 country names
# in 8 regions.  The order is part of its meaning: substring matching takes
# the first entry that fits.
COUNTRY_REGIONS = (
    # North America
    ("USA", "North America"), ("United States", "North America"), ("US", "North America"),
    ("Canada", "North America"), ("Mexico", "North America"),
    # Western Europe
    ("Germany", "Western Europe"), ("France", "Western Europe"), ("Spain", "Western Europe"),
    ("Italy", "Western Europe"), ("UK", "Western Europe"), ("United Kingdom", "Western Europe"),
    ("Netherlands", "Western Europe"), ("Belgium", "Western Europe"),
    ("Switzerland", "Western Europe"), ("Austria", "Western Europe"),
    ("Portugal", "Western Europe"), ("Ireland", "Western Europe"), ("Denmark", "Western Europe"),
    ("Norway", "Western Europe"), ("Sweden", "Western Europe"), ("Finland", "Western Europe"),
    ("Luxembourg", "Western Europe"),
    # Eastern Europe
    ("Poland", "Eastern Europe"), ("Czech Republic", "Eastern Europe"),
    ("Hungary", "Eastern Europe"), ("Slovakia", "Eastern Europe"),
    ("Slovenia", "Eastern Europe"), ("Croatia", "Eastern Europe"), ("Estonia", "Eastern Europe"),
    ("Latvia", "Eastern Europe"), ("Lithuania", "Eastern Europe"), ("Romania", "Eastern Europe"),
    ("Bulgaria", "Eastern Europe"), ("Serbia", "Eastern Europe"),
    ("Bosnia and Herzegovina", "Eastern Europe"), ("Montenegro", "Eastern Europe"),
    ("North Macedonia", "Eastern Europe"), ("Albania", "Eastern Europe"),
    ("Moldova", "Eastern Europe"), ("Ukraine", "Eastern Europe"), ("Belarus", "Eastern Europe"),
    ("Russia", "Eastern Europe"),
    # South America
    ("Brazil", "South America"), ("Argentina", "South America"), ("Chile", "South America"),
    ("Colombia", "South America"), ("Peru", "South America"), ("Venezuela", "South America"),
    ("Ecuador", "South America"), ("Bolivia", "South America"), ("Paraguay", "South America"),
    ("Uruguay", "South America"), ("Guyana", "South America"), ("Suriname", "South America"),
    ("French Guiana", "South America"),
    # Asia
    ("China", "Asia"), ("Japan", "Asia"), ("India", "Asia"), ("South Korea", "Asia"),
    ("Thailand", "Asia"), ("Indonesia", "Asia"), ("Malaysia", "Asia"), ("Singapore", "Asia"),
    ("Philippines", "Asia"), ("Vietnam", "Asia"), ("Taiwan", "Asia"), ("Hong Kong", "Asia"),
    ("Pakistan", "Asia"), ("Bangladesh", "Asia"), ("Sri Lanka", "Asia"), ("Myanmar", "Asia"),
    ("Cambodia", "Asia"), ("Laos", "Asia"), ("Mongolia", "Asia"), ("Nepal", "Asia"),
    ("Bhutan", "Asia"), ("Maldives", "Asia"), ("Brunei", "Asia"),
    # Middle East
    ("Turkey", "Middle East"), ("Iran", "Middle East"), ("Iraq", "Middle East"),
    ("Saudi Arabia", "Middle East"), ("UAE", "Middle East"), ("Kuwait", "Middle East"),
    ("Qatar", "Middle East"), ("Bahrain", "Middle East"), ("Oman", "Middle East"),
    ("Yemen", "Middle East"), ("Jordan", "Middle East"), ("Lebanon", "Middle East"),
    ("Syria", "Middle East"), ("Israel", "Middle East"), ("Palestine", "Middle East"),
    ("Cyprus", "Middle East"), ("Afghanistan", "Middle East"),
    # Oceania
    ("Australia", "Oceania"), ("New Zealand", "Oceania"), ("Fiji", "Oceania"),
    ("Papua New Guinea", "Oceania"), ("Solomon Islands", "Oceania"), ("Vanuatu", "Oceania"),
    ("Samoa", "Oceania"), ("Tonga", "Oceania"), ("Kiribati", "Oceania"), ("Tuvalu", "Oceania"),
    ("Palau", "Oceania"), ("Marshall Islands", "Oceania"), ("Micronesia", "Oceania"),
    ("Nauru", "Oceania"), ("Cook Islands", "Oceania"),
    # Africa
    ("South Africa", "Africa"), ("Egypt", "Africa"), ("Nigeria", "Africa"), ("Kenya", "Africa"),
    ("Ghana", "Africa"), ("Morocco", "Africa"), ("Tunisia", "Africa"), ("Algeria", "Africa"),
    ("Libya", "Africa"), ("Sudan", "Africa"), ("Ethiopia", "Africa"), ("Tanzania", "Africa"),
    ("Uganda", "Africa"), ("Zambia", "Africa"), ("Zimbabwe", "Africa"), ("Botswana", "Africa"),
    ("Namibia", "Africa"), ("Angola", "Africa"), ("Mozambique", "Africa"),
    ("Madagascar", "Africa"), ("Mauritius", "Africa"), ("Seychelles", "Africa"),
    ("Ivory Coast", "Africa"), ("Senegal", "Africa"), ("Mali", "Africa"),
    ("Burkina Faso", "Africa"), ("Niger", "Africa"), ("Chad", "Africa"), ("Cameroon", "Africa"),
    ("Central African Republic", "Africa"), ("Democratic Republic of the Congo", "Africa"),
    ("Republic of the Congo", "Africa"), ("Gabon", "Africa"), ("Equatorial Guinea", "Africa"),
    ("Sao Tome and Principe", "Africa"), ("Cape Verde", "Africa"), ("Guinea-Bissau", "Africa"),
    ("Guinea", "Africa"), ("Sierra Leone", "Africa"), ("Liberia", "Africa"), ("Gambia", "Africa"),
    ("Rwanda", "Africa"), ("Burundi", "Africa"), ("Djibouti", "Africa"), ("Somalia", "Africa"),
    ("Eritrea", "Africa"), ("Comoros", "Africa"), ("Malawi", "Africa"), ("Lesotho", "Africa"),
    ("Swaziland", "Africa"), ("Eswatini", "Africa"),
)

# Fax masks by delivered country, and the mask for any other country.
FAX_MASKS = {
    "Germany": "+49-XXX-XXXXXXX",
    "USA": "+1-XXX-XXX-XXXX",
    "France": "+33-X-XX-XX-XX-XX",
    "UK": "+44-XXX-XXX-XXXX",
}
DEFAULT_FAX_MASK = "+XX-XXX-XXXXXXX"

# Domains for generated supplier home pages.
HOME_PAGE_DOMAINS = ("company.com", "business.org", "corp.net", "enterprise.biz",
                     "trading.com", "suppliers.net", "wholesale.com")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def standardize_country(c: Column | str) -> Column:
    """Recode the three known spellings; keep everything else as delivered."""
    s = _col(c)
    out = None
    for original, standard in COUNTRY_STANDARD_NAMES.items():
        out = (F.when(s == F.lit(original), F.lit(standard)) if out is None
               else out.when(s == F.lit(original), F.lit(standard)))
    return out.otherwise(s)


def _literal_map(pairs) -> Column:
    return F.create_map(*[F.lit(x) for pair in pairs for x in pair])


def region_for_country(c: Column | str) -> Column:
    """Exact-match region of a country name from the region map, NULL when absent."""
    return F.try_element_at(_literal_map(COUNTRY_REGIONS), _col(c))


def region_map_frame(spark: SparkSession) -> DataFrame:
    """The region map as a small table with its position (fixed size, safe to broadcast)."""
    rows = [(i, name, region) for i, (name, region) in enumerate(COUNTRY_REGIONS)]
    return spark.createDataFrame(rows, "position int, map_country string, map_region string")


def fax_mask(c: Column | str) -> Column:
    return F.coalesce(F.try_element_at(_literal_map(FAX_MASKS.items()), _col(c)),
                      F.lit(DEFAULT_FAX_MASK))
