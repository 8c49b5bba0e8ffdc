"""flightlab: flight punctuality analytics as composable Spark DataFrame jobs.

Sub-packages:

* ``functions`` - column expressions (clock parsing, UTC conversion, casts, hashing).
* ``operators`` - DataFrame -> DataFrame steps (filters, joins, aggregates, events, features).
* ``sources``   - readers and writers (archives, CSV, JSON lines, JDBC, JSON documents).
* ``models``    - logistic and categorical on-time models, training and scoring.
* ``streaming`` - Structured Streaming versions of the event, forwarding and scoring jobs.
* ``plans``     - whole jobs that read a folder of tables and return a result DataFrame.
"""

__version__ = "0.1.0"
