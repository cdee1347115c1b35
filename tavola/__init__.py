"""tavola: order, loyalty and delivery analytics on Spark DataFrames.

Two businesses are covered: a restaurant with a loyalty scheme (purchases, menu,
members) and a pizza delivery service (order lines, courier orders, couriers and
the pizza dimension tables).  Every analysis is a function from DataFrames to a
DataFrame built only from Spark's own expressions, so Catalyst plans it and it
runs unchanged from a laptop to a large cluster.

Layout:

* ``tavola.sources``   - table schemas, reading and validation.
* ``tavola.functions`` - column expressions: list and unit parsing, exact rounding.
* ``tavola.operators`` - shared table operators (cleaning, delivery flags,
  list explosion, as-of matching, effective ingredients, line pricing).
* ``tavola.plans``     - the analyses of both businesses and the batch jobs.
* ``tavola.streaming`` - incremental versions of the running totals.
"""

__version__ = "0.1.0"
