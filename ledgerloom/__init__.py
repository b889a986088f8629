"""ledgerloom: a sales warehouse built from reusable PySpark DataFrame operators.

Raw CRM and ERP extracts are loaded into a bronze layer, cleaned into a silver
layer and published as a gold star schema (customer and product dimensions and
a sales fact). Data-quality checks, analytic reports, delivery-file ingestion
and streaming variants of the loads are built from the same operators.

Sub-packages:

* ``functions`` - column expressions (keys, dates, vocabularies, money repair).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (cleansing,
  windows, dense surrogate keys, joins, quality checks, profiles).
* ``sources`` - typed extract readers, delivery-line parsing and the table
  store used for atomic full refreshes.
* ``plans`` - the sales warehouse itself: silver and gold tables, checks,
  reports and the layer jobs.
* ``streaming`` - Structured Streaming versions of the sales loads.
"""

__version__ = "0.1.0"
