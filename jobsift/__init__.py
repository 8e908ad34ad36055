"""Job-postings analytics on Spark: landed feeds to ranked jobs, reports and digests."""

import sys

from pyspark import cloudpickle

# The few Python functions that run inside tasks (the HTML parser UDF, the list
# writer) travel with the task by value, so executors need no installed copy
# of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
