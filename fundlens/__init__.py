"""fundlens: start-up funding analytics on Spark.

Reads the companies, funding rounds and category-to-sector mapping files,
cleans and joins them, chooses a round type by its average size and ranks the
leading countries, sectors and companies. Every stage is a DataFrame function
(:mod:`fundlens.plans.stages`) and, for SQL users, a named view
(:mod:`fundlens.plans.sql_views`).
"""

from fundlens.options import PRESETS, AnalysisOptions

__all__ = ["AnalysisOptions", "PRESETS"]
