"""Build small source tables of sales, invoices and events for tests with hand-computed expected results."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

from tests.support import to_tuples, write_tables

ENTERED_AT = "2022-01-01"


class SourceDataBuilder:
    """Builds test source tables. Zones 20, 21 and 22 map to sectors A, B and null. Fiscal code V is a sale; X is not."""

    def __init__(self, spark, folder):
        self._spark, self._folder = spark, folder
        self.tables = defaultdict(list)
        self.add("fiscal_codes", ("V", "V"), ("R", "R"), ("X", "X"))
        self.add("zones", (20, "A"), (21, "B"), (22, None), (99, "FAR"))

    def add(self, table, *rows):
        self.tables[table] += rows

    def sell(
        self,
        issue_date,
        *prices,
        settled=None,
        customer=1,
        zone=20,
        status="A",
        flag="S",
        code="V",
        entered=ENTERED_AT
    ):
        """Add an order with one line per price. Order IDs start at 1, and the address ID equals the zone ID."""
        order_id = len(self.tables["sales_orders"]) + 1
        if zone and (customer, zone, zone, "S") not in self.tables["addresses"]:
            self.add("addresses", (customer, zone, zone, "S"))
        self.add(
            "sales_orders",
            (order_id, customer, zone, issue_date, settled, status, flag, entered),
        )
        self.add("order_lines", *((order_id, code, price, 1) for price in prices))

    def invoice(
        self, invoice_id, issue_date, *lines, branch=3, customer=1, status="N", flag="S"
    ):
        self.add(
            "invoices",
            (branch, invoice_id, customer, issue_date, status, flag, ENTERED_AT),
        )
        self.add(
            "invoice_lines",
            *((branch, invoice_id, *invoice_line) for invoice_line in lines)
        )

    def track(self, order_ref, *events):
        """Add tracking events from (day of May 2024, event code) pairs."""
        self.add(
            "tracking_events",
            *(
                (order_ref, None, date(2024, 5, day), code, ENTERED_AT)
                for day, code in events
            )
        )

    def write(self):
        return write_tables(self._folder, **self.tables)

    def result(self, job, *, where="true", **options):
        """Run the job and return a Counter of its rows, with dates as strings and decimals as floats."""
        table = job(self._spark, self.write(), **options).filter(where).toArrow()
        return Counter(tuple(map(_to_primitive, row)) for row in to_tuples(table))


def line(price, icms=0, freight=0, code="V", book=0, flag="S", pis=0, cofins=0):
    """Build an invoice line with a quantity of 1."""
    return (code, price, 1, freight, book, icms, pis, cofins, flag)


def rows(*expected):
    return Counter(expected)


def _to_primitive(value):
    return (
        str(value)
        if isinstance(value, date)
        else float(value) if isinstance(value, Decimal) else value
    )
