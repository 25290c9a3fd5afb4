"""lodgeflow: a PySpark warehouse and report library for a short-stay rental marketplace.

Raw deliveries of hosts, listings and bookings are loaded into an append-only bronze layer
under a high-water mark, refined into keyed silver tables by upsert, joined into one big
table (OBT) and a fact table, and tracked as type-2 dimension histories.  Dashboard figures
and data-quality checks are ordinary distributed DataFrame queries over those tables.

Subpackages:
    sources    -- table schemas, staging readers, CSV line parsing of landing files
    functions  -- column expressions (price bands, response bands, totals, formatting)
    operators  -- generic table operators (latest per key, incremental append, upsert,
                  join chains, SCD2 merge, quality checks)
    plans      -- the rental pipeline and the dashboard reports built from the operators
    streaming  -- Structured Streaming drivers for delivery-by-delivery and file loads
"""

__version__ = "0.1.0"
