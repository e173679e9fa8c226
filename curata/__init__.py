"""curata: reference-data curation on Spark.

DataFrame operators that extract records from yearly text releases and fetched web pages,
consolidate versioned code lists, assign gapless surrogate codes, link free text to a
dictionary by exact and fuzzy matching, report what did not link, detect languages and apply
translations across text columns, and assemble page text into HTML documents.

Sub-packages:

* ``functions`` - column expressions (``Column -> Column``).
* ``sources``   - readers and writers (text releases, delimited files, HTML, CSV sinks).
* ``operators`` - table operators (``DataFrame -> DataFrame``).
* ``plans``     - end-to-end jobs over the standard input tables, one per output.
* ``streaming`` - incremental versions of the jobs over Structured Streaming.
"""

__version__ = "0.1.0"
