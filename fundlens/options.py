"""Analysis options and the four named presets.

The same funding analysis has four historical formulations that disagree in
small ways (how keys are cleaned, which flags count, how ties break, how many
countries take part). Each difference is one field here, so one implementation
serves all of them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Texts the single-machine variant reads as missing values (the pandas defaults).
PANDAS_NA_VALUES = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


@dataclass(frozen=True)
class AnalysisOptions:
    # Reading
    delimiter_fallback: bool = True        # companies: retry comma when tab gives one column
    na_values: tuple[str, ...] = ()        # extra texts read as NULL (empty field is always NULL)
    bad_amounts: str = "null"              # amounts that are no number: 'null' or 'fail'
    # Keys and text
    strip_slashes: bool = True             # key loses outer slashes as well as spaces
    whitespace: str = "spaces"             # 'spaces' (U+0020) or 'unicode' trimming
    dedupe_companies: bool = True          # one company per key, smallest src_order
    separators: tuple[str, ...] = ("|", ",", ";")
    # Mapping
    truthy: tuple[str, ...] = ("1", "1.0", "true", "True")
    label_style: str = "spaced"            # 'spaced', 'words' or 'alnum'
    category_key: str = "trim"             # 'trim' or 'alnum_space' (lookup side only)
    distinct_mapping: str = "after"        # 'after' normalising, 'before' it, or 'none'
    drop_null_category: bool = False       # lookup rows with a NULL category are dropped
    match_null_category: bool = False      # a NULL primary sector matches a NULL category
    default_sector: str = "others"
    # Round type
    round_type: str | None = None          # fixed type, or None to choose by average
    band: tuple[float, float] | None = (5.0, 15.0)  # eligible average, in millions
    fallback_type: str = "venture"
    # Countries
    n_top: int = 9
    n_countries: int = 3
    null_country_slot: bool = False        # NULL country competes for a slot, then drops
    # Sectors and rounds
    sector_metric: str = "amount"          # 'amount' or 'count'
    sector_ties: str = "name"              # 'name' (one winner) or 'all'
    round_ties: str = "permalink"          # 'permalink' or 'src_order'
    null_amount_rounds: bool = True        # NULL amounts may still give a (NULL) winner
    empty_sum: float | None = None         # sum of an all-NULL group (pandas gives 0.0)
    # Scale
    hot_key_fraction: float | None = 1e-3  # largest share of all rounds that one key brings to a join task
    # Result
    unit: str = "millions"                 # 'millions' or 'usd'
    digits: int | None = None              # round millions half to even, or keep exact

    def with_(self, **changes) -> "AnalysisOptions":
        return replace(self, **changes)


DEFAULT = AnalysisOptions()

VIEWS = AnalysisOptions(delimiter_fallback=False, n_countries=4, null_country_slot=True)

DATAFRAME = AnalysisOptions(
    strip_slashes=False,
    dedupe_companies=False,
    separators=("|", ","),
    label_style="words",
    round_type="venture",
    n_countries=4,
    null_country_slot=True,
    unit="usd",
)

CTE = AnalysisOptions(
    truthy=("1",),
    label_style="alnum",
    category_key="alnum_space",
    distinct_mapping="none",
    drop_null_category=True,
    default_sector="Others",
    band=None,
    sector_metric="count",
    sector_ties="all",
)

CTE_VENTURE = CTE.with_(round_type="venture")

PANDAS = AnalysisOptions(
    na_values=PANDAS_NA_VALUES,
    whitespace="unicode",
    distinct_mapping="before",
    match_null_category=True,
    round_type="venture",
    n_countries=4,
    null_country_slot=True,
    round_ties="src_order",
    null_amount_rounds=False,
    empty_sum=0.0,
    digits=3,
)

PRESETS: dict[str, AnalysisOptions] = {
    "default": DEFAULT,
    "views": VIEWS,
    "dataframe": DATAFRAME,
    "cte": CTE,
    "cte_venture": CTE_VENTURE,
    "pandas": PANDAS,
}
