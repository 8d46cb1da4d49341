"""Reading raw inputs and stored tables, and writing results (edges of every job)."""

from fleet_spark.sources.tables import (
    INVOICE_SCHEMA,
    LISTING_SCHEMA,
    RENTAL_SCHEMA,
    read_invoices,
    read_listings,
    read_rentals,
)

__all__ = ["INVOICE_SCHEMA", "LISTING_SCHEMA", "RENTAL_SCHEMA", "read_invoices", "read_listings", "read_rentals"]
