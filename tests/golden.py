"""A small hand-made dataset whose flagship answer is known for every preset.

All company names, keys and amounts here are made up for the tests.
"""

from __future__ import annotations

COMPANY_HEADER = [
    "src_order", "permalink", "name", "homepage_url", "category_list", "status",
    "country_code", "state_code", "region", "city", "founded_at",
]

# (src_order, permalink, category_list, country_code); other columns are NULL.
COMPANY_ROWS = [
    (1, "/Org/Alpha", "Apps|Games", "USA"),
    (2, "/org/beta/", "Biotech,Apps", "usa"),
    (3, "/org/gamma", "Biotech;Apps", "GBR"),
    (4, "/org/delta", "Apps", "GBR"),
    (5, "/org/eps", None, "IND"),
    (6, "/org/zeta", "E-Commerce", "IND"),
    (7, "/org/eta", "Apps", None),
    (8, "/ORG/ALPHA", "Biotech", "CAN"),
    (9, "/org/café", "Apps,Biotech|Games", "FRA"),
    (10, "/org/theta", "Games", "DEU"),
]

INVESTMENT_HEADER = [
    "src_order", "company_permalink", "funding_round_permalink", "funding_round_type",
    "funding_round_code", "funded_at", "raised_amount_usd",
]

# (src_order, company_permalink, funding_round_type, raised_amount_usd)
INVESTMENT_ROWS = [
    (1, "/org/alpha", "venture", "12000000"),
    (2, "/ORG/ALPHA", " Venture ", "9000000"),
    (3, "/org/beta", "venture", "14000000"),
    (4, "/org/gamma", "venture", "10000600"),
    (5, "/org/delta", "venture", "4000000"),
    (6, "/org/delta", "venture", None),
    (7, "/org/eps", "venture", "6000000"),
    (8, "/org/zeta", "venture", "3000000"),
    (9, "/org/eta", "venture", "30000000"),
    (10, "/ORG/CAFÉ", "venture", "5000000"),
    (11, "/org/theta", "venture", "1000000"),
    (12, "/org/missing", "venture", "99000000"),
    (13, "/org/alpha", "seed", "500000"),
    (14, "/org/beta", "private_equity", "80000000"),
    (15, "/org/zeta", "angel", "undisclosed"),
]

MAPPING_HEADER = [
    "category_list", "Automotive & Sports", "Blanks", "Cleantech / Semiconductors",
    "Entertainment", "Health", "Manufacturing", "News, Search and Messaging", "Others",
    "Social, Finance, Analytics, Advertising",
]

MAPPING_ROWS = [
    (None, "0", "1", "0", "0", "0", "0", "0", "0", "0"),
    ("Apps", "0", "0", "0", "0", "0", "0", "1", "0", "0"),
    ("Biotech", "0", "0", "0", "0", "1", "0", "0", "0", "0"),
    ("Games", "0", "0", "0", "1", "0", "0", "0", "0", "0"),
    ("E-Commerce", "0", "0", "0", "0", "0", "0", "0", "0", "1"),
]

EXPECTED = {
    "default": [
        ("GBR", "health", "org/gamma", 10.0006),
        ("IND", "others", "org/eps", 6.0),
        ("USA", "news, search and messaging", "org/alpha", 12.0),
    ],
    "views": [
        ("GBR", "health", "org/gamma", 10.0006),
        ("IND", "others", "org/eps", 6.0),
        ("USA", "news, search and messaging", "org/alpha", 12.0),
    ],
    "pandas": [
        ("GBR", "health", "org/gamma", 10.001),
        ("IND", "blanks", "org/eps", 6.0),
        ("USA", "news, search and messaging", "org/alpha", 12.0),
    ],
    "dataframe": [
        ("CAN", "health", "/org/alpha", 12000000.0),
        ("GBR", "others", "/org/gamma", 10000600.0),
        ("USA", "news search and messaging", "/org/alpha", 12000000.0),
    ],
    "cte": [
        ("USA", "health", "org/beta", 80.0),
    ],
    "cte_venture": [
        ("GBR", "newssearchandmessaging", "org/delta", 4.0),
        ("IND", "Others", "org/eps", 6.0),
        ("USA", "newssearchandmessaging", "org/alpha", 12.0),
    ],
}


def frames(spark):
    """(companies, investments, mapping) as all-text DataFrames with src_order."""
    companies = spark.createDataFrame(
        [(s, p, None, None, c, None, cc, None, None, None, None) for s, p, c, cc in COMPANY_ROWS],
        "src_order long, " + ", ".join(f"`{c}` string" for c in COMPANY_HEADER[1:]),
    )
    investments = spark.createDataFrame(
        [(s, p, f"/round/{s}", t, None, None, a) for s, p, t, a in INVESTMENT_ROWS],
        "src_order long, " + ", ".join(f"`{c}` string" for c in INVESTMENT_HEADER[1:]),
    )
    mapping = spark.createDataFrame(MAPPING_ROWS, ", ".join(f"`{c}` string" for c in MAPPING_HEADER))
    return companies, investments, mapping
