"""Spark column functions for the envelope's bare Avro encoding.

``encode_envelope`` and ``decode_envelope`` run the codec of
:mod:`tickstream.functions.avro_codec` as Arrow UDFs, one Arrow batch per call,
inside whatever stage reads or writes the records.  The codec module is pickled
by value, so executors need no copy of this package to run it.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from tickstream.functions import avro_codec
from tickstream.schemas import ENVELOPE

cloudpickle.register_pickle_by_value(avro_codec)

DECODED = StructType(
    [
        StructField("status", StringType(), True),
        StructField("data", ENVELOPE["data"].dataType, True),
        StructField("type", StringType(), True),
    ]
)

# Decode outcomes.
OK = "ok"
NULL_VALUE = "null_value"
MALFORMED = "malformed"


_encode_udf = F.arrow_udf(avro_codec.encode_batch, BinaryType())
# Marked nondeterministic so the optimizer never duplicates the call when a
# filter or projection refers to the decoded struct more than once.
_decode_udf = F.arrow_udf(avro_codec.decode_batch, DECODED).asNondeterministic()


def encode_envelope(envelope: Column) -> Column:
    """Bare Avro datum (no header, fingerprint or registry prefix) of an
    envelope struct ``{data, type}`` with the wire types."""
    return _encode_udf(envelope.cast(ENVELOPE))


def decode_envelope(value: Column) -> Column:
    """``struct<status, data, type>`` of a binary value: status is ``'ok'``,
    ``'null_value'`` or ``'malformed'``; data and type are NULL unless ok."""
    return _decode_udf(value)
