"""fleetlens: fleet-operations analytics on Spark.

Every operator takes and returns DataFrames.  Inventory exports, raw command
output from storage clusters and cache hosts, certificate dumps and
notification envelopes go in; compliance reports, health tables, scrub plans,
cache metrics, renewal lists and chat payloads come out.  Nothing here acts on
a host: each result is a table or a stream that a team can act on.

Modules:

* ``sources``    typed table readers and the multi-format inventory loader
* ``functions``  column expressions shared by operators (time, text, ranking)
* ``operators``  the DataFrame -> DataFrame building blocks, one module per domain
* ``plans``      whole jobs that chain operators and write dated outputs
* ``streaming``  Structured Streaming versions of the event-driven jobs
"""

__all__ = ["AS_OF"]

from fleetlens.functions.time import AS_OF
