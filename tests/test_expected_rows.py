"""Every job on a small data set, against rows worked out by hand.

Companies, keys and amounts are made up for the tests. ``ada`` has two lines and
``fox`` no round; ``cor`` belongs to a category with two sectors, ``dun`` to one
that the mapping lacks; ``eel`` has neither country nor category. Round 1 is
listed twice, id 7 stands for two different rounds, and ``nil`` is no company.
Venture rounds average 8 million over the mapped rounds, seed rounds 1 million.
"""

import math
import os

import pytest

from fundlens.plans import jobs, stages

COMPANIES = [
    (1, "/org/ada", "Apps|Games", "USA"),
    (2, "/Org/Bix/", "Biotech", "usa"),
    (3, "/org/cor", "Duo;Apps", "GBR"),
    (4, "/org/dun", "Robots", "GBR"),
    (5, "/org/eel", None, None),
    (6, "/org/fox", "Games", "IND"),
    (7, "/ORG/ADA", "Biotech", "CAN"),
]
INVESTMENTS = [
    (1, "/org/ada", "/r/1", "venture", "8000000"),
    (2, "/ORG/ADA", "/r/2", " Venture ", "4000000"),
    (3, "/org/bix", "/r/3", "venture", "9000000"),
    (4, "/org/cor", "/r/4", "venture", " 6000000 "),
    (5, "/org/dun", "/r/5", "venture", None),
    (6, "/org/eel", "/r/6", "venture", "1.5E+07"),
    (7, "/org/ada", "/r/7", "seed", "1000000"),
    (8, "/org/bix", "/r/8", "seed", "undisclosed"),
    (9, "/org/nil", "/r/9", "venture", "6000000"),
    (10, "/org/ada", "/r/1", "venture", "8000000"),
    (11, "/org/cor", "/r/7", "seed", "1000000"),
]
# Flags that are not listed are '0'.
MAPPING = [
    (None, {"others": "1"}),
    ("Apps", {"news_search_and_messaging": "1"}),
    ("Biotech", {"health": "1"}),
    ("Duo", {"health": "true", "news_search_and_messaging": "1.0", "others": None}),
    ("Games", {"entertainment": "yes"}),
]
HEADER = ["category_list", *jobs.STANDARD_SECTOR_COLUMNS]
MEDIA = "news search and messaging"
M = 1e6

# job: (columns, rows). Jobs with many columns are compared on the telling ones.
EXPECTED = {
    "table_shape": (
        "table_name row_count column_count",
        [("companies", 7, 11), ("investments", 11, 7), ("category_mapping", 5, 10)],
    ),
    "clean_companies": (
        "src_order permalink country_code",
        [(1, "org/ada", "USA"), (2, "org/bix", "USA"), (3, "org/cor", "GBR"), (4, "org/dun", "GBR"),
         (5, "org/eel", None), (6, "org/fox", "IND")],
    ),
    "clean_investments": (
        "src_order company_permalink funding_round_type raised_amount_usd",
        [(1, "org/ada", "venture", 8 * M), (2, "org/ada", "venture", 4 * M), (3, "org/bix", "venture", 9 * M),
         (4, "org/cor", "venture", 6 * M), (5, "org/dun", "venture", None), (6, "org/eel", "venture", 15 * M),
         (7, "org/ada", "seed", M), (8, "org/bix", "seed", None), (9, "org/nil", "venture", 6 * M),
         (10, "org/ada", "venture", 8 * M), (11, "org/cor", "seed", M)],
    ),
    "mapping_long": (
        "category_list main_sector",
        [(None, "others"), ("apps", MEDIA), ("biotech", "health"), ("duo", "health"), ("duo", MEDIA)],
    ),
    "mapping_long_static": (
        "category_list main_sector",
        [(None, "others"), ("apps", MEDIA), ("biotech", "health"), ("duo", "health"), ("duo", MEDIA)],
    ),
    "mapping_long_positional": (
        "category_list position main_sector",
        [(None, 7, "others"), ("apps", 6, MEDIA), ("biotech", 4, "health"), ("duo", 4, "health"), ("duo", 6, MEDIA)],
    ),
    "mapping_long_strict": (
        "category_list main_sector",
        [("apps", "newssearchandmessaging"), ("biotech", "health")],
    ),
    "mapping_sector_columns": ("position column_name", list(enumerate(HEADER[1:]))),
    "sanitize_mapping_headers": (
        "position original_name sanitized_name", [(i, name, name) for i, name in enumerate(HEADER)],
    ),
    "mapping_flag_anomalies": (
        "category_list column_name flag_text occurrences",
        [("Duo", "others", None, 1), ("Games", "entertainment", "yes", 1)],
    ),
    "multi_sector_categories": ("category_list sector_count sectors", [("duo", 2, ("health", MEDIA))]),
    "master_base": (
        "src_order company_permalink country_code primary_sector",
        [(1, "org/ada", "USA", "apps"), (2, "org/ada", "USA", "apps"), (3, "org/bix", "USA", "biotech"),
         (4, "org/cor", "GBR", "duo"), (5, "org/dun", "GBR", "robots"), (6, "org/eel", None, None),
         (7, "org/ada", "USA", "apps"), (8, "org/bix", "USA", "biotech"), (10, "org/ada", "USA", "apps"),
         (11, "org/cor", "GBR", "duo")],
    ),
    "master": (
        "src_order main_sector",
        [(1, MEDIA), (2, MEDIA), (3, "health"), (4, "health"), (4, MEDIA), (5, "others"), (6, "others"),
         (7, MEDIA), (8, "health"), (10, MEDIA), (11, "health"), (11, MEDIA)],
    ),
    "funding_type_avg": (
        "funding_round_type avg_raised_amount_usd avg_raised_amount_usd_million",
        [("seed", M, 1.0), ("venture", 8 * M, 8.0)],
    ),
    "eligible_funding_types": (
        "funding_round_type avg_raised_amount_usd avg_raised_amount_usd_million", [("venture", 8 * M, 8.0)],
    ),
    "chosen_type": ("funding_round_type", [("venture",)]),
    "chosen_rounds": (
        "src_order main_sector",
        [(1, MEDIA), (2, MEDIA), (3, "health"), (4, "health"), (4, MEDIA), (5, "others"), (6, "others"), (10, MEDIA)],
    ),
    "focus_country_rounds": (
        "src_order main_sector",
        [(1, MEDIA), (2, MEDIA), (3, "health"), (4, "health"), (4, MEDIA), (5, "others"), (10, MEDIA)],
    ),
    "top_countries": (
        "country_code raised_amount_usd raised_amount_usd_million", [("USA", 29 * M, 29.0), ("GBR", 12 * M, 12.0)],
    ),
    "sector_analysis": (
        "country_code main_sector investment_count raised_amount_usd raised_amount_usd_million",
        [("GBR", "health", 1, 6 * M, 6.0), ("GBR", MEDIA, 1, 6 * M, 6.0), ("GBR", "others", 1, None, None),
         ("USA", "health", 1, 9 * M, 9.0), ("USA", MEDIA, 3, 20 * M, 20.0)],
    ),
    "sector_analysis_all_countries": (
        "country_code main_sector investment_count raised_amount_usd raised_amount_usd_million",
        [("GBR", "health", 1, 6 * M, 6.0), ("GBR", MEDIA, 1, 6 * M, 6.0), ("GBR", "others", 1, None, None),
         ("USA", "health", 1, 9 * M, 9.0), ("USA", MEDIA, 3, 20 * M, 20.0), (None, "others", 1, 15 * M, 15.0)],
    ),
    "sector_share_per_country": (
        "country_code main_sector raised_amount_usd share",
        [("GBR", "health", 6 * M, 0.5), ("GBR", MEDIA, 6 * M, 0.5), ("GBR", "others", None, None),
         ("USA", "health", 9 * M, 9 / 29), ("USA", MEDIA, 20 * M, 20 / 29)],
    ),
    "top_sector_per_country": (
        "country_code main_sector raised_amount_usd raised_amount_usd_million",
        [("GBR", "health", 6 * M, 6.0), ("USA", MEDIA, 20 * M, 20.0)],
    ),
    "top_sector_by_count": (
        "country_code main_sector investment_count raised_amount_usd raised_amount_usd_million",
        [("GBR", "health", 1, 6 * M, 6.0), ("GBR", MEDIA, 1, 6 * M, 6.0), ("GBR", "others", 1, None, None),
         ("USA", MEDIA, 3, 20 * M, 20.0)],
    ),
    "top_company_per_sector": (
        "country_code main_sector company_permalink raised_amount_usd",
        [("GBR", "health", "org/cor", 6 * M), ("GBR", MEDIA, "org/cor", 6 * M), ("GBR", "others", "org/dun", None),
         ("USA", "health", "org/bix", 9 * M), ("USA", MEDIA, "org/ada", 8 * M)],
    ),
    "top_company_rank_first": (
        "country_code main_sector company_permalink raised_amount_usd src_order",
        [("GBR", "health", "org/cor", 6 * M, 4), ("GBR", MEDIA, "org/cor", 6 * M, 4),
         ("USA", "health", "org/bix", 9 * M, 3), ("USA", MEDIA, "org/ada", 8 * M, 1)],
    ),
    "top_countries_per_sector": (
        "main_sector rank country_code investment_count raised_amount_usd raised_amount_usd_million",
        [("health", 1, "USA", 1, 9 * M, 9.0), ("health", 2, "GBR", 1, 6 * M, 6.0), (MEDIA, 1, "USA", 3, 20 * M, 20.0),
         (MEDIA, 2, "GBR", 1, 6 * M, 6.0), ("others", 1, "GBR", 1, None, None)],
    ),
    "top_countries_per_round_type": (
        "funding_round_type country_code rank raised_amount_usd raised_amount_usd_million",
        [("seed", "GBR", 1, 2 * M, 2.0), ("seed", "USA", 2, M, 1.0),
         ("venture", "USA", 1, 29 * M, 29.0), ("venture", "GBR", 2, 12 * M, 12.0)],
    ),
    "investable_companies": (
        "country_code main_sector company_permalink raised_amount_usd_million",
        [("GBR", "health", "org/cor", 6.0), ("USA", MEDIA, "org/ada", 8.0)],
    ),
    "investable_companies_by_type": (
        "funding_round_type country_code main_sector company_permalink raised_amount_usd_million",
        [("seed", "GBR", "health", "org/cor", 1.0), ("seed", "USA", MEDIA, "org/ada", 1.0),
         ("venture", "GBR", "health", "org/cor", 6.0), ("venture", "USA", MEDIA, "org/ada", 8.0)],
    ),
    "investable_companies_cte_venture": (
        "country_code main_sector company_permalink raised_amount_usd_million",
        [("GBR", "Others", "org/cor", 6.0), ("USA", "newssearchandmessaging", "org/ada", 8.0)],
    ),
    "country_sector_leaders": (
        "country_code main_sector company_permalink raised_amount_usd_million sector_raised_amount_usd",
        [("GBR", "health", "org/cor", 6.0, 6 * M), ("USA", MEDIA, "org/ada", 8.0, 20 * M)],
    ),
    "country_round_type_totals": (
        "country_code funding_round_type round_count raised_amount_usd avg_raised_amount_usd",
        [("GBR", "seed", 1, M, M), ("GBR", "venture", 2, 6 * M, 6 * M), ("USA", "seed", 2, M, M),
         ("USA", "venture", 4, 29 * M, 7.25 * M), (None, "venture", 1, 15 * M, 15 * M)],
    ),
    "round_type_mix_per_country": (
        "country_code funding_round_type round_count round_share raised_amount_usd amount_share",
        [("GBR", "seed", 1, 1 / 3, M, 1 / 7), ("GBR", "venture", 2, 2 / 3, 6 * M, 6 / 7),
         ("USA", "seed", 2, 1 / 3, M, 1 / 30), ("USA", "venture", 4, 2 / 3, 29 * M, 29 / 30),
         (None, "venture", 1, 1.0, 15 * M, 1.0)],
    ),
    "company_funding_totals": (
        "company_permalink country_code round_count raised_amount_usd largest_round_usd",
        [("org/ada", "USA", 4, 21 * M, 8 * M), ("org/bix", "USA", 2, 9 * M, 9 * M), ("org/cor", "GBR", 2, 7 * M, 6 * M),
         ("org/dun", "GBR", 1, None, None), ("org/eel", None, 1, 15 * M, 15 * M)],
    ),
    "largest_rounds": (
        "rank src_order company_permalink country_code funding_round_permalink raised_amount_usd",
        [(1, 6, "org/eel", None, "/r/6", 15 * M), (2, 3, "org/bix", "USA", "/r/3", 9 * M),
         (3, 1, "org/ada", "USA", "/r/1", 8 * M), (4, 10, "org/ada", "USA", "/r/1", 8 * M),
         (5, 4, "org/cor", "GBR", "/r/4", 6 * M), (6, 2, "org/ada", "USA", "/r/2", 4 * M)],
    ),
    "funding_type_avg_unmapped": (
        "funding_round_type round_count amount_count avg_raised_amount_usd avg_raised_amount_usd_million",
        [("seed", 3, 2, M, 1.0), ("venture", 8, 7, 8 * M, 8.0)],
    ),
    "amount_quarantine": ("src_order funding_round_permalink raw_amount", [(8, "/r/8", "undisclosed")]),
    "duplicate_companies": ("permalink line_count kept_src_order country_count", [("org/ada", 2, 1, 2)]),
    "repeated_rounds": (
        "funding_round_permalink line_count first_src_order identical", [("/r/1", 2, 1, True), ("/r/7", 2, 7, False)],
    ),
    "orphan_rounds": ("src_order company_permalink funding_round_permalink", [(9, "org/nil", "/r/9")]),
    "companies_without_rounds": ("permalink src_order country_code", [("org/fox", 6, "IND")]),
    "unmapped_primary_sectors": ("primary_sector round_count company_count", [("robots", 1, 1), (None, 1, 1)]),
}
WIDE = {"clean_companies", "clean_investments", "master_base", "master", "chosen_rounds", "focus_country_rounds"}


def rounded(rows):
    """Rows as sorted tuples, numbers at nine digits."""
    def plain(value):
        if isinstance(value, float):
            return round(value, 9 - math.ceil(math.log10(abs(value) + 1)))
        return tuple(value) if isinstance(value, list) else value

    return sorted((tuple(plain(v) for v in row) for row in rows), key=lambda r: [(v is None, str(v)) for v in r])


def text_columns(names):
    return ", ".join(f"{name} string" for name in names)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    companies = spark.createDataFrame(
        [(i, key, None, None, categories, None, country, None, None, None, None) for i, key, categories, country in COMPANIES],
        "src_order long, " + text_columns(stages.COMPANY_COLUMNS[1:]),
    )
    investments = spark.createDataFrame(
        [(i, key, round_id, kind, None, None, amount) for i, key, round_id, kind, amount in INVESTMENTS],
        "src_order long, " + text_columns(stages.INVESTMENT_COLUMNS[1:]),
    )
    mapping = spark.createDataFrame(
        [(category, *[flags.get(c, "0") for c in HEADER[1:]]) for category, flags in MAPPING], text_columns(HEADER)
    )
    for name, df in (("companies", companies), ("investments", investments), ("category_mapping", mapping)):
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_job(spark, tables, name):
    columns, expected = EXPECTED[name]
    df = getattr(jobs, name)(spark, tables)
    if name not in WIDE:
        assert df.columns == columns.split()
    assert rounded(df.select(*columns.split()).collect()) == rounded(expected)
