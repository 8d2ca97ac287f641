"""fanlens: customer and audience analytics for a social-network advertising product, on Spark.

Layers:

* ``fanlens.sources``   readers and writers for the raw tables, text exports, LIBSVM and feature tables.
* ``fanlens.functions`` column expressions shared by the operators (date parsing, tag-list parsing, ...).
* ``fanlens.operators`` DataFrame -> DataFrame building blocks (RFM, segmentation, conversion,
  audience matching, collaborative filtering, data-quality checks, sketches).
* ``fanlens.plans``     the named jobs: each takes ``(spark, data_dir)`` and returns the job's result table.
* ``fanlens.streaming`` incremental versions of the order, spend, conversion and audience jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
