"""Validation and reporting of teaching-assignment data on Spark.

The package is organised as a small pipeline, load -> validate -> log -> curate -> report:

* ``teachload.functions``  column expressions (key normalisation, hour parsing, message text)
* ``teachload.sources``    declared schemas, table readers, CSV export and the issue log store
* ``teachload.operators``  generic DataFrame operators and the validation rules
* ``teachload.plans``      whole jobs: validation runs, curation, reports, log maintenance
* ``teachload.streaming``  Structured Streaming versions of the row checks and the overlap check

Every function takes and returns DataFrames (or paths), so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
