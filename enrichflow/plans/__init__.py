"""Jobs over the project tables.

Each public job takes ``(spark, data_dir, ...)``, reads the Parquet tables it
needs from ``data_dir`` and returns a lazy DataFrame; ``*_SQL`` constants beside
a job state the same result in SQL over tables of the same names.

* ``ingest`` - landed Avro files: preview, copy, enrich-and-load, restartable loader
* ``warehouse`` - the warehouse person table: name lookup, refresh, upsert, duplicates
* ``people`` - persons and cities: joins, lookups, counts, unmatched and conflicting cities
* ``numbers`` - the integer feed: branch counts, counter reports, routing, tracing
* ``landing`` - landed records: statistics, dedup, validation, delays, samples, top names
* ``runs`` - job listings: current state, merges, durations, failures, latest runs
* ``logs`` - job logs: dedup, archive, counts, templates, lag, searches, labels, gaps
* ``models`` - failure classifier and log anomaly scores
"""
