"""panewise: windowed summaries of keyed message streams on Spark.

Raw ``key,value`` messages become typed records, are grouped into event-time
windows, and each key's total is reported next to the window's largest value
and record count, with late-data handling, early partial panes and a
dead-letter output for messages that cannot be parsed.

Packages:

* ``functions``  column expressions (decoding, parsing, event time, rendering)
* ``sources``    readers and idempotent sinks for message tables and topics
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      whole jobs over a folder of message tables
* ``streaming``  the live Structured Streaming jobs
"""
