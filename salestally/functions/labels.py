"""Portuguese labels that the dashboards use as lookup keys for metrics."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

ISSUED = "EMISSAO"
SETTLED = "BAIXA"
# Maps each date basis to the order column used as the sale date. Listed in report order.
BASES = {ISSUED: "issue_date", SETTLED: "settle_date"}

GRAND_TOTAL = "GERAL"

# Indicator names.
MONTH_SALES = "RESULTADO MES"
NET_REVENUE = "VENDA LIQUIDA"
MONTH_TARGET = "META MES ATUAL"
ATTAINMENT = "ALCANCE"
EXPECTED_ATTAINMENT = "ALCANCE ESPERADO"
PACE_VARIANCE = "VAR ALCANCE ESPERADO"
LAST_YEAR_SALES = "RESULTADO MES ANO PASSADO"
YTD_SALES = "RESULTADO YTD"

# Display names by branch code. Not every branch has one.
BRANCH_NAMES = {1: "MATRIZ", 3: "JOINVILLE", 4: "CRICIUMA", 5: "CHAPECO", 8: "BC"}


def label_codes(column: str, labels: Mapping[int, str]) -> Column:
    """Map codes to labels, falling back to the code cast to a string."""
    cases = [when(col(column) == code, label) for code, label in labels.items()]
    return coalesce(*cases, col(column).cast("string"))


def is_grand_total() -> Column:
    """Check whether ``sector`` is the grand total. The comparison is null-safe because null is a valid sector."""
    return col("sector").eqNullSafe(GRAND_TOTAL)
