"""sealwright: bulk envelope encryption, decryption and key rotation for object stores on Spark.

Objects, keyrings and rule manifests are DataFrames. The library selects objects by bucket and
key prefix, finds the versioned key (KEK) that protects each one, re-seals bodies under a fresh
per-object data key (DEK) with AES-GCM, and reports what was planned, processed and rejected.
All heavy lifting runs as Spark SQL expressions (``aes_encrypt``/``try_aes_decrypt``, ``md5``,
variant JSON parsing) so the work stays inside whole-stage code generation on the executors.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside tasks (mapInPandas/mapInArrow) are shipped by value, so executors do
# not need this package installed; shipping it with --py-files works as well.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
