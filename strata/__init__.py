"""strata: a Spark-native scrape warehouse.

Turns tables of crawled HTML pages into entity records (countries, persons,
weapons) and loads them idempotently into raw, bronze and silver layers, with
a retry queue for rate-limited pages, integrity repair and run auditing.
"""

import sys

from pyspark import cloudpickle

# Python stages (the HTML tokenizer, per-alliance country resolution) run on
# executors; ship this package's code with each task so executors need not
# have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
