"""basketry: retail sales-line preprocessing and customer analytics on Apache Spark.

Turns raw till-feed sales lines into analysis-ready tables: clean lines
enriched with customer, ad week, product hierarchy, store, banner and
margin; customer status (in scope, active, new); a repaired 52/53-week
retail calendar; a product hierarchy resolved by basket counts; plus
reports, data-quality checks and streaming variants of the cleaning job.
Every transformation is a DataFrame function built from Spark's own
operators.
"""

from basketry.params import REGIONS, RunParams

__all__ = ["REGIONS", "RunParams"]
