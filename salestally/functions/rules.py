"""Business rules for filtering source rows. Codes must match exactly, and a null code never passes a rule."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# Codes used by the order, invoicing and tracking system.
YES = "S"
NO = "N"
CANCELLED_ORDER = "C"
NORMAL_INVOICE = "N"
HEAD_OFFICE = 1
IMPORTED_EVENT = "1810"
DISPATCHED_EVENT = "3000"
CANCELLED_EVENT = "9000"


@dataclass(frozen=True)
class Codes:
    """Configurable code lists for reports. Duplicate codes have no effect.

    ``ref_first_char`` and ``ref_last_char`` are the 1-based, inclusive bounds of the order's
    external reference within an import event's note.
    """

    sale_natures: Sequence[str] = ("V", "R", "SR")
    reported_zones: Sequence[int] = tuple(range(20, 29))
    reported_fin_flags: Sequence[str] = ("S", "L", "N")
    unreported_branches: Sequence[int] = (HEAD_OFFICE,)
    import_events: Sequence[str] = (IMPORTED_EVENT,)
    ref_first_char: int = 24
    ref_last_char: int = 31

    def __post_init__(self) -> None:
        if any(isinstance(value, str) for value in vars(self).values()):
            raise TypeError("Codes are given as lists and positions as numbers.")
        if not 1 <= self.ref_first_char <= self.ref_last_char:
            raise ValueError(
                "The external reference must start at character 1 or later, and not after its end."
            )


DEFAULT_CODES = Codes()


def is_sale_code(codes: Codes = DEFAULT_CODES) -> Column:
    """Check whether a fiscal code represents a sale. All sale natures add to the totals."""
    return col("nature").isin(*codes.sale_natures)


def is_reporting_zone(codes: Codes = DEFAULT_CODES) -> Column:
    """Check whether a zone is included in the sector reports."""
    return col("zone_id").isin(*codes.reported_zones)


def is_billing_address() -> Column:
    """Check whether an address is flagged as a billing address."""
    return col("billing_flag") == YES


def is_customer() -> Column:
    """Check whether an account is flagged as a customer."""
    return col("customer_flag") == YES


def is_active_order() -> Column:
    """Check whether an order has a non-null status and is not cancelled."""
    return col("status") != CANCELLED_ORDER


def is_reported_posting(codes: Codes = DEFAULT_CODES) -> Column:
    """Check whether an order's financial posting type is included in reports."""
    return col("fin_flag").isin(*codes.reported_fin_flags)


def is_valid_order(codes: Codes = DEFAULT_CODES) -> Column:
    """Check whether an order counts towards sales."""
    return is_active_order() & is_reported_posting(codes)


def is_valid_invoice() -> Column:
    """Check whether an invoice has normal status (neither cancelled nor denied)."""
    return col("status") == NORMAL_INVOICE


def is_unreported_branch(codes: Codes = DEFAULT_CODES) -> Column:
    """Check whether a branch is excluded from branch revenue despite having targets, e.g. the head office."""
    return col("branch_id").isin(*codes.unreported_branches)


def is_financial_line(invoice_is_posted: Column) -> Column:
    """Check whether to include an invoice line: always for flag N, and for S only if the invoice has a posting flag."""
    return (col("line_flag") == NO) | ((col("line_flag") == YES) & invoice_is_posted)


def fails_rule(rule: Column) -> Column:
    """Return true where ``rule`` evaluates to false or null."""
    return ~coalesce(rule, lit(False))


def first_matching_reason(reasons: Mapping[str, Column]) -> Column:
    """Return the name of the first matching condition, or null if none match."""
    return coalesce(*(when(condition, name) for name, condition in reasons.items()))
