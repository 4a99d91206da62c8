"""Order fulfilment, inventory and production analytics on Apache Spark.

Terminology used throughout the package:

* a **site** is a (region, product) pair;
* a **cell** is a site on one date, the grain of the gold table;
* **OTIF** is the share of orders delivered by the promised date. Delivered quantities are not
  recorded, so only the "on time" half of "on time, in full" can be measured.
"""

__version__ = "0.1.0"
