"""Training-data preparation: text extraction, tokenisation, deduplication,
decontamination, classification, sharding and token files, each as a Spark
operator over a table of documents. :mod:`eventlens.llm.queries` holds ready
jobs of ``(spark, data_dir)``.
"""
