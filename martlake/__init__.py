"""martlake: a Spark-native real-time warehouse for an online shop.

Behaviour logs and database change records are cleaned and routed into a detail
layer, dimensions are kept as upserted snapshots, orders and payments are joined
into wide tables, and five windowed reports (visitors, products, provinces,
search keywords, product keywords) are computed from them.  Every operator is a
DataFrame function that runs the same way over batch tables and streams.

Subpackages:

* ``sources``   - readers for tables, topics and JDBC stores
* ``sinks``     - writers for topics, routed streams, report stores and snapshots
* ``functions`` - column expressions shared by the operators (time, JSON, text)
* ``operators`` - the warehouse's transformations, grouped by layer
* ``plans``     - whole jobs over a folder of input tables
* ``streaming`` - the same jobs as Structured Streaming queries
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
