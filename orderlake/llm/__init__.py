"""Text preprocessing for language model training: cleaning, deduplication, scoring and mixing.

Nothing else in the library imports this package. Unless an operator documents otherwise:

- it reads only the columns it specifies, so other columns may have any names;
- null text is treated as an empty string, and text is never truncated;
- rows with a null id are dropped, and the rest are deduplicated by id (`corpus.deduplicate_by_id`);
- an empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
