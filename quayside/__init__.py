"""Import-shipment analytics on Apache Spark: from raw spreadsheets to cleaned line items, reports and audits."""

__version__ = "0.1.0"
