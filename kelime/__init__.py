"""kelime: a Spark-native toolkit for news-text analytics.

Cleaning and tokenising corpora, building vocabularies, mining phrases,
training and searching word embeddings, pooling document vectors,
classifying and clustering articles, and evaluating the results, all as
DataFrame jobs that Spark partitions, shuffles and optimises.

Layout:
    functions/  column expressions (normalisers, tokenisers, hashing)
    sources/    readers and writers for article folders, line corpora,
                wiki dumps, vocabulary and vector files
    operators/  DataFrame-in, DataFrame-out building blocks
    plans/      end-to-end jobs over a folder of input tables
    streaming/  Structured Streaming ingestion and lookup jobs
"""

__version__ = "0.1.0"
