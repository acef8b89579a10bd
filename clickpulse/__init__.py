"""Clickstream and web access-log analytics on Spark.

The library turns raw behaviour lines and access-log lines into typed tables, ranks the most
viewed items and most requested pages over sliding event-time windows, counts hourly page views
and visitors (exactly, with mergeable visitor bitmaps, or with fixed-size sketches), and handles
late data: boards as a live job with lateness would build them, the late-row side output, revised
rankings and changelogs. Batch work is expressed with DataFrames and Spark SQL; continuous work
uses Structured Streaming.

Layout:
    functions  column expressions: parsing, predicates, window arithmetic, visitor slots, reports
    operators  DataFrame -> DataFrame building blocks: dedupe, sliding counts, top-N, arrival
               order scans, visitor counts, bitmaps, frequency sketches, offsets
    sources    reading tables, ordered line files and topic records; publishing to a topic
    plans      the end-to-end jobs, one function per result, taking (spark, data_dir)
    streaming  the continuous versions of the jobs
"""

__version__ = "0.1.0"
