"""Spark jobs for partner fee reconciliation in a lead generation business.

Lenders report each month which of our leads converted to loans or cards. This package matches those statements to the
lead log, recomputes the agreed fees, reports discrepancies, and publishes ledgers, statements and invoices.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
