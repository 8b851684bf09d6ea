"""Keep the mapped rounds table current while companies and rounds arrive in deliveries.

A delivery adds to the stored table and changes none of its rows: a company stays
as it was first delivered, and so do its rounds. Rounds whose company hasn't come
yet wait beside the table and enter it with the delivery that brings the company.
Lines are known by ``src_order``, so a delivery that comes twice adds nothing.

Each delivery stores only what is new: its companies, its rounds, and the rounds still
waiting. They are published together, so a delivery that
stops half-way can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.options import DEFAULT, AnalysisOptions
from fundlens.plans import stages
from fundlens.sources.versions import TableStore


def deliver(
    store: TableStore,
    companies: DataFrame,
    investments: DataFrame,
    mapping: DataFrame,
    options: AnalysisOptions = DEFAULT,
) -> DataFrame:
    """Add a delivery of company and round lines to the store and return the whole table.

    ``src_order`` must tell the lines of all deliveries apart. A company that comes
    in several lines of one delivery counts by the first. Sectors come from the
    ``mapping`` at the time a company is first delivered.
    """
    if "src_order" not in investments.columns:
        raise ValueError("deliveries need src_order, by which a line is known when it comes again")
    earlier = store.versions()
    with store.new_version() as version:
        known = store.read_all("companies")
        arrived = stages.company_dimension(companies, mapping, options).where("permalink is not null")
        if known is not None:
            arrived = arrived.join(known.select("permalink"), "permalink", "left_anti")
        arrived = version.write("companies", arrived.select(*stages.COMPANY_COLUMNS, "primary_sector", "main_sector"))
        all_companies = arrived if known is None else known.unionByName(arrived)

        lines = stages.clean_investments(investments, options).where("company_permalink is not null")
        lines = lines.dropDuplicates(["src_order"])
        if earlier:
            lines = _unknown_lines(lines, store.read_all("rounds"))
            lines = lines.unionByName(earlier[-1].read("rounds").where("waiting").select(*lines.columns))
        joined = stages.join_rounds_to_companies(lines, all_companies, options, how="left")
        # Every known company has a main sector.
        version.write(
            "rounds",
            joined.select(
                *stages.MASTER_COLUMNS,
                F.col("main_sector").isNull().alias("waiting"),
                F.lit(len(earlier) + 1).alias("delivery"),
            ),
        )
    return delivered_rounds(store)


def _unknown_lines(lines: DataFrame, rounds: DataFrame) -> DataFrame:
    """Lines that no earlier delivery brought.

    Only stored lines between the first and last new one can be the same, and
    those are few parts of the stored files, as lines mostly come in order.
    """
    first, last = lines.agg(F.min("src_order"), F.max("src_order")).first()
    near = rounds.where(F.col("src_order").between(F.lit(first), F.lit(last)))
    return lines.join(near.select("src_order"), "src_order", "left_anti")


def delivered_rounds(store: TableStore) -> DataFrame:
    """The mapped rounds of all deliveries so far, with the number of the ``delivery`` that completed each."""
    rounds = store.read_all("rounds")
    if rounds is None:
        raise ValueError(f"nothing has been delivered to {store.folder}")
    return rounds.where(~F.col("waiting")).drop("waiting")


def waiting_rounds(store: TableStore) -> DataFrame:
    """Cleaned rounds whose company no delivery has brought yet."""
    latest = store.latest()
    if latest is None:
        raise ValueError(f"nothing has been delivered to {store.folder}")
    return latest.read("rounds").where("waiting").select(*stages.INVESTMENT_COLUMNS)
