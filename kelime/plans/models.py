"""Classifier, clustering and topic jobs over the article folders.

Models are ``pyspark.ml`` pipelines: fitting runs distributed over the
training rows, and only model-sized state (coefficients, trees, centroids and
the forest's vocabulary) lives on the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, OneVsRest
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import (CountVectorizer, HashingTF, IndexToString, RegexTokenizer,
                                StringIndexer, Tokenizer)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelime.functions import text as T
from kelime.operators import metrics as M
from kelime.operators import vocab as V
from kelime.operators.forest import TermForest
from kelime.operators.labels import key_split
from kelime.session import checkpoint_root, freeze, output_path, path_exists
from kelime.sources import articles as A
from kelime.sources.tables import table

SEED = 10
#: Vocabularies keep every term of the rows that they are fitted on.
ALL_TERMS = 2**31 - 1


def _files(spark, tables_dir):
    return table(spark, tables_dir, "article_files")


def _split(spark, tables_dir):
    arts = A.labelled_split_articles(_files(spark, tables_dir))
    return arts.filter(F.col("split") == "train"), arts.filter(F.col("split") == "test")


def report_metrics(preds: DataFrame, path: str) -> None:
    """Write the confusion matrix, per-label and weighted metrics of ``preds``."""
    rows = preds.select("label", "prediction").withColumn("_all", F.lit(0))
    cm = M.confusion_matrix(rows, ["_all"])
    M.confusion_matrix(rows, ["_all"]).drop("_all").write.mode("overwrite").parquet(f"{path}/confusion")
    M.label_metrics(cm, ["_all"]).drop("_all", "total", "tp").write.mode("overwrite").parquet(f"{path}/labels")
    M.summary_metrics(cm, ["_all"]).drop("_all").write.mode("overwrite").parquet(f"{path}/summary")


def _hashed_features(df: DataFrame) -> DataFrame:
    return df.withColumn("words", T.tokens_regex("text"))


def train_eval_logreg(spark, tables_dir, report_path: str | None = None):
    """Logistic regression on 5,000 hashed word counts; one prediction per test article."""
    train, test = _split(spark, tables_dir)
    pipe = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="features", numFeatures=5000),
        LogisticRegression(maxIter=20, regParam=0.01, family="multinomial")])
    model = pipe.fit(_hashed_features(train))
    preds = model.transform(_hashed_features(test)).select("doc_key", "label", "prediction")
    report_metrics(preds, report_path or output_path(spark, "logreg-report"))
    return preds


def train_eval_svm(spark, tables_dir, max_iter: int = 100):
    """One-vs-rest linear SVM on hashed counts, with one raw margin per class."""
    train, test = _split(spark, tables_dir)
    pipe = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="features", numFeatures=5000),
        OneVsRest(classifier=LinearSVC(maxIter=max_iter, regParam=0.0), parallelism=5)])
    model = pipe.fit(_hashed_features(train))
    out = model.transform(_hashed_features(test))
    return out.select("doc_key", "label", "prediction", vector_to_array("rawPrediction").alias("margins"))


def category_classifiers(seed: int = SEED) -> dict[str, Pipeline]:
    """Unfitted classifiers by name; each learns ``category`` from ``content``, the file as it was."""
    index = StringIndexer(inputCol="category", outputCol="label", stringOrderType="frequencyDesc", handleInvalid="skip")
    hashed = [RegexTokenizer(inputCol="content", outputCol="words", pattern="[ \\t\\n\\r\\f]+"),
              HashingTF(inputCol="words", outputCol="features", numFeatures=5000)]
    return {
        "forest": Pipeline(stages=[
            index, Tokenizer(inputCol="content", outputCol="words"),
            CountVectorizer(inputCol="words", outputCol="features", vocabSize=ALL_TERMS),
            TermForest(numTrees=20, maxDepth=5, seed=seed)]),
        "logreg": Pipeline(stages=[index, *hashed, LogisticRegression(maxIter=20, regParam=0.01, family="multinomial")]),
        "svm": Pipeline(stages=[index, *hashed, OneVsRest(classifier=LinearSVC(maxIter=100, regParam=0.0), parallelism=5)]),
    }


def _scoring_model(model: PipelineModel) -> PipelineModel:
    """The fitted pipeline without its label indexer, naming the predicted category.

    The indexer is only needed to build training labels; scoring new text must
    not require (or filter on) a category column.
    """
    labels = model.stages[0].labels
    return PipelineModel(stages=model.stages[1:] + [
        IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)])


def train_eval_random_forest(spark, tables_dir, report_path: str | None = None):
    """Random forest on fitted-vocabulary counts; labels indexed by frequency."""
    train, test = _split(spark, tables_dir)
    model = category_classifiers()["forest"].fit(train.drop("label"))
    # Small, and read for every figure: the forest scores the articles once.
    preds = freeze(model.transform(test.drop("label")).select("doc_key", "category", "label", "prediction"))
    report_metrics(preds, report_path or output_path(spark, "forest-report"))
    return preds


def default_model_path(spark: SparkSession, tables_dir: str, kind: str = "forest") -> str:
    """Stable location of the category model of a kind trained from ``tables_dir``."""
    base = spark.conf.get("kelime.output.dir", None) or checkpoint_root(spark)
    tag = hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:12]
    return f"{base.rstrip('/')}/models/category-{kind}-{tag}"


def save_classifier(name: str, docs: DataFrame, path: str) -> PipelineModel:
    """Fit a classifier on ``docs`` (category, content) and save it for ``predict_text``, overwriting."""
    fitted = category_classifiers()[name].fit(docs.select("category", "content"))
    _scoring_model(fitted).write().overwrite().save(path)
    return fitted


def train_forest_model(spark, tables_dir, path: str | None = None):
    """Train the forest on all valid top-folder articles and save it, overwriting."""
    docs = A.valid_top_articles(_files(spark, tables_dir))
    fitted = save_classifier("forest", docs, path or default_model_path(spark, tables_dir))
    labels = fitted.stages[0].labels
    index = spark.createDataFrame([(float(i), c) for i, c in enumerate(labels)], "label double, category string")
    counts = docs.groupBy("category").agg(F.count(F.lit(1)).alias("n_train"))
    return index.join(counts, "category").select("label", "category", "n_train")


def load_category_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def predict_text(model: PipelineModel, docs: DataFrame, key: str = "path") -> DataFrame:
    """``(key, category)`` predicted from ``content`` by a stored category model; ``docs`` may be a stream."""
    return model.transform(docs.select(key, "content")).select(key, F.col("predicted_category").alias("category"))


def predict_categories(spark, tables_dir, path: str | None = None):
    """Score every article file with the saved category model.

    The model is trained first only where none was saved; one that can't be
    loaded is an error and stays as it is.
    """
    path = path or default_model_path(spark, tables_dir)
    if not path_exists(spark, path):
        train_forest_model(spark, tables_dir, path)
    model = load_category_model(path)
    files = _files(spark, tables_dir)
    name = A.file_name_of()
    picked = (files.select("path", "file_id", "landed_at", "content")
              .filter(F.col("path").endswith(".txt") & ~name.contains("file_list")))
    return predict_text(model, A.latest_per_path(picked))


def train_logreg_model(spark, tables_dir, path: str) -> None:
    """Fit the logistic regression on the training articles and save it, overwriting."""
    save_classifier("logreg", _split(spark, tables_dir)[0], path)


def select_category_model(spark, tables_dir, path: str | None = None, report_path: str | None = None):
    """Compare the classifiers on the same held-out quarter of the articles, and save the best for later use.

    One row a model with its weighted figures; the most accurate one is
    ``chosen``, fitted again on all articles and saved.  Confusion counts and
    figures by category are written to ``report_path``.
    """
    docs = freeze(A.valid_top_articles(_files(spark, tables_dir)).select(
        "path", "category", "label", "content", key_split("path", SEED).alias("split")))
    train, test = docs.filter("split = 'train'"), docs.filter("split = 'test'")
    scored = None
    for name, pipeline in category_classifiers().items():
        model = _scoring_model(pipeline.fit(train.select("category", "content")))
        preds = model.transform(test.select(F.col("label").alias("truth"), "content")).select(
            F.lit(name).alias("model"), F.col("truth").alias("label"), A.category_label("predicted_category").alias("prediction"))
        scored = preds if scored is None else scored.unionByName(preds)
    # Small, and read for every figure: the models score the articles once.
    confusion = freeze(M.confusion_matrix(scored, ["model"]))
    report = report_path or output_path(spark, "model-choice")
    confusion.write.mode("overwrite").parquet(f"{report}/confusion")
    M.label_metrics(confusion, ["model"]).drop("total", "tp").write.mode("overwrite").parquet(f"{report}/labels")
    names = spark.createDataFrame([(name,) for name in category_classifiers()], "model string")
    figures = freeze(names.join(M.summary_metrics(confusion, ["model"]), "model", "left").fillna(0, ["n"]))
    best = figures.orderBy(F.desc_nulls_last("accuracy"), "model").first()["model"]
    save_classifier(best, docs, path or default_model_path(spark, tables_dir, "best"))
    return figures.withColumn("chosen", F.col("model") == best)


def cluster_articles_kmeans(spark, tables_dir, k: int = 5):
    """k-means over raw counts of distinct articles, then category spread per cluster."""
    split = A.split_scan(_files(spark, tables_dir), mode="all").select("file_name", "text")
    docs = (split.filter(F.col("file_name").rlike(A.ARTICLE_NAME))
            .select(F.col("file_name").alias("doc_key"), T.tokens_space("text").alias("words"))
            .distinct())
    docs = docs.withColumn("category", F.regexp_extract("doc_key", A.ARTICLE_NAME, 1)).filter(
        F.col("category").isin(list(A.CATEGORY_LABELS)))
    docs = freeze(docs.withColumn("text_hash", F.xxhash64("words")))
    # Every pass of k-means reads the vectors: counted and stored once.
    vectors = freeze(V.term_vectors(docs, V.fit_vocabulary(docs), ["doc_key", "text_hash"])
                     .select("category", "features"))
    out = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster").fit(vectors).transform(vectors)
    return out.groupBy("category", F.col("cluster").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("n"))


def lda_topics(spark, tables_dir, k: int = 5, iters: int = 10, terms: int = 10, stop: int = 20):
    """Five EM-LDA topics of the valid top-folder articles, ten heaviest words each."""
    docs = A.valid_top_articles(_files(spark, tables_dir))
    toks = docs.select("path", F.filter(
        F.regexp_extract_all(F.lower("text"), F.lit("[^ \\t\\n\\r\\f]+"), 0),
        lambda w: w.rlike("^\\p{L}{4,}\\z")).alias("words"))
    toks = freeze(toks)
    vocab = freeze(V.vocab_drop_top(V.term_counts(toks), stop))
    vectors = freeze(V.term_vectors(toks, vocab, ["path"]).select("features"))
    topics = LDA(k=k, maxIter=iters, optimizer="em", seed=SEED).fit(vectors).describeTopics(terms)
    flat = topics.select(F.col("topic").cast("int").alias("topic"),
                         F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("_r", "_t"))
    return (flat.select("topic", (F.col("_r") + 1).cast("int").alias("rank"),
                        F.col("_t.termIndices").alias("term"), F.col("_t.termWeights").alias("weight"))
            .join(vocab.select(F.col("word_id").alias("term"), "word"), "term")
            .select("topic", "rank", "word", "weight"))
