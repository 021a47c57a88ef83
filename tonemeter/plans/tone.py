"""Dictionary tone analyses.

Prepared sentences are the expensive part: boundary sentences on the topic,
rewritten by the whole rule table. ``prepare_corpus`` writes them once; the
tone jobs read the saved folder back instead of rewriting again, and a
restarted job reuses a finished folder.

Counting works on token windows matched to the dictionary with one broadcast
join (see ``tonemeter.operators.dictionary``). Article tone needs only sums
per article, so the match rows and the word counts are aggregated by
``doc_id`` separately and joined on that one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemeter.functions import rules as R
from tonemeter.functions import text as T
from tonemeter.operators import aggregates as A
from tonemeter.operators import dictionary as D
from tonemeter.operators import models as M
from tonemeter.operators import normalize as N
from tonemeter.operators import segment as G
from tonemeter.operators.corpus import current_articles, keep_current
from tonemeter.operators.wildcards import wildcard_matches
from tonemeter.plans import store
from tonemeter.plans.store import saved_step
from tonemeter.sources.reference import ordered_rules, topic_keywords
from tonemeter.sources.tables import Corpus, table_path

TOPIC = "migration"
PREPARED = ["doc_id", "sentence_number", "sentence_id", "country", "body", "body_prepped"]
TONE_DOC = [
    "doc_id", "country", "positive", "negative", "neg_positive", "neg_negative", "total_words",
    "positive_share", "negative_share", "tone_index",
]


# ---------------------------------------------------------------- sentences


def _current_texts(c: Corpus) -> DataFrame:
    """Current articles with text: copies reduced inside each task, one row per article."""
    return current_articles(c.articles, ["doc_id", "country", "text"]).where(F.col("text").isNotNull())


def sentences_boundary(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercase boundary sentences of every current article."""
    s = G.sentences_boundary(_current_texts(Corpus(spark, folder)), ["doc_id", "country"])
    return s.select("doc_id", "sentence_number", "sentence", "country")


def topic_sentences_prefix(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Boundary sentences where a topic keyword starts a word, renumbered after the filter."""
    c = Corpus(spark, folder)
    kws = topic_keywords(c.topic_keywords, topic, "prefix")
    return G.current_prefix_sentences(c.articles, kws, ["country"]).select(
        "doc_id", "sentence_number", "sentence_id", "sentence", "country"
    )


def prepared_sentences(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Topic sentences with ``body`` and the fully rewritten ``body_prepped`` (not written)."""
    c = Corpus(spark, folder)
    rules = ordered_rules(c.rewrite_rules)
    kws = topic_keywords(c.topic_keywords, topic, "prefix")
    rows = c.articles.where(F.col("text").isNotNull())
    s = G.prefix_topic_sentences(rows, kws, ["doc_id", "fetched_at", "country"]).select(
        "doc_id", "fetched_at", "sentence_number", "sentence_id", "country", F.col("sentence").alias("body")
    )
    # Copies and older versions are dropped before rewriting, so the rule
    # table runs once per current sentence however often an article arrived.
    current = keep_current(s, c.articles)
    return R.rewrite_frame(current, "body", "body_prepped", rules).select(*PREPARED)


def _prepared_path(spark: SparkSession, folder: str, root: str | None, topic: str) -> str:
    return store.table_location(spark, f"prepared_sentences-{store.fingerprint(topic)}", folder, root)


def _prepared_inputs(folder: str) -> list[str]:
    return [table_path(folder, name) for name in ("articles", "rewrite_rules", "topic_keywords")]


def prepare_corpus(spark: SparkSession, folder: str, root: str | None = None, topic: str = TOPIC) -> DataFrame:
    """Rewrite topic sentences, replace the topic's saved folder, and return it read back."""
    signature = store.input_signature(spark, _prepared_inputs(folder))
    return store.write_table(
        prepared_sentences(spark, folder, topic), _prepared_path(spark, folder, root, topic), text_rows=True,
        signature=signature,
    )


def saved_prepared(spark: SparkSession, folder: str, root: str | None = None, topic: str = TOPIC) -> DataFrame:
    """The saved prepared sentences of a topic, rebuilt unless a finished folder from the same inputs exists."""
    return store.reuse_or_write(
        lambda: prepared_sentences(spark, folder, topic), spark, _prepared_path(spark, folder, root, topic),
        _prepared_inputs(folder), text_rows=True,
    )


def rewrite_corpus(spark: SparkSession, folder: str, rules: DataFrame | None = None) -> DataFrame:
    """Every current article text rewritten by all stages of a rule table."""
    c = Corpus(spark, folder)
    docs = current_articles(c.articles, ["doc_id", "text"]).where(F.col("text").isNotNull())
    return N.rewrite_corpus(docs, rules if rules is not None else c.rewrite_rules).select("doc_id", "text_out")


def _stage_query(stage_fn):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        c = Corpus(spark, folder)
        docs = current_articles(c.articles, ["doc_id", "text"]).where(F.col("text").isNotNull())
        return stage_fn(docs, c.rewrite_rules).select("doc_id", "text_out")

    run.__doc__ = f"{stage_fn.__doc__} Applied to current article texts."
    run.__name__ = stage_fn.__name__
    return run


expand_contractions = _stage_query(N.expand_contractions)
mask_by_punctuation = _stage_query(N.mask_by_punctuation)
collapse_acronyms = _stage_query(N.collapse_acronyms)
strip_abbreviations = _stage_query(N.strip_abbreviations)
space_punctuation = _stage_query(N.space_punctuation)
normalize_negation = _stage_query(N.normalize_negation)
mask_false_hits = _stage_query(N.mask_false_hits)
mark_proper_nouns = _stage_query(N.mark_proper_nouns)


def normalize_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Current article texts with white space collapsed and trimmed."""
    c = Corpus(spark, folder)
    docs = current_articles(c.articles, ["doc_id", "text"]).where(F.col("text").isNotNull())
    return N.normalize_whitespace(docs).select("doc_id", "text_out")


def rule_hit_counts(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """How many prepared topic sentences (and articles) each rule changed."""
    c = Corpus(spark, folder)
    s = G.current_prefix_sentences(c.articles, topic_keywords(c.topic_keywords, topic, "prefix"), [])
    return N.rule_hit_counts(s, c.rewrite_rules, "sentence").select(
        "rule_id", "stage", "position", "sentences_changed", "documents_changed"
    )


# ---------------------------------------------------------------- dictionary


def token_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each saved prepared sentence."""
    return D.token_sequences(saved_prepared(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """White-space separated pieces of each saved prepared sentence."""
    return saved_prepared(spark, folder).select(
        "doc_id", "sentence_number", T.count_pieces("body_prepped").alias("total_words")
    )


def category_dictionary_compile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dictionary patterns with their word count, stem flag and stem."""
    return D.compile_dictionary(Corpus(spark, folder).category_dictionary).select(
        "category", "pattern", "n_words", "is_stem", "stem"
    )


def dictionary_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every dictionary span in the prepared sentences."""
    c = Corpus(spark, folder)
    return D.dictionary_matches(D.token_sequences(saved_prepared(spark, folder)), c.category_dictionary)


def longest_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary spans not inside a longer span."""
    c = Corpus(spark, folder)
    return D.longest_matches(D.dictionary_matches(D.token_sequences(saved_prepared(spark, folder)), c.category_dictionary))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Kept matches per prepared sentence and category."""
    return D.category_counts(longest_matches(spark, folder))


def _sentence_counts(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    return D.sentence_counts(saved_prepared(spark, folder), c.category_dictionary,
                             ["sentence_id", "country", "body_prepped"])


def category_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """One row per prepared sentence with the four category counts."""
    return _sentence_counts(spark, folder).select(
        "doc_id", "sentence_number", "sentence_id", "country", "body_prepped", *D.CATEGORIES
    )


def sentence_tone(spark: SparkSession, folder: str) -> DataFrame:
    """Negation-aware proportions per prepared sentence."""
    return D.sentence_tone(_sentence_counts(spark, folder)).select(
        "doc_id", "sentence_number", "total_words", "positive_prop", "negative_prop", "tone_index"
    )


def tone_of_prepared(prepared: DataFrame, dictionary: DataFrame, keep: list[str]) -> DataFrame:
    """Article counts and tone from prepared sentences.

    Matches are summed per article, words per article, and the two are joined
    on ``doc_id``; articles whose sentences have no match keep zero counts.
    """
    kept = D.longest_matches(D.dictionary_matches(D.token_sequences(prepared), dictionary))
    hits = D.category_columns(kept, ["doc_id"])
    words = prepared.groupBy("doc_id", *keep).agg(F.sum(T.count_pieces("body_prepped")).cast("bigint").alias("total_words"))
    counts = words.join(hits, "doc_id", "left").fillna(0, subset=D.CATEGORIES)
    return D.document_tone(counts)


def tone_document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Category totals, shares and tone of every article with a prepared sentence."""
    c = Corpus(spark, folder)
    return tone_of_prepared(saved_prepared(spark, folder), c.category_dictionary, ["country"]).select(*TONE_DOC)


def preparation_stage_effects(spark: SparkSession, folder: str) -> DataFrame:
    """For each rewriting stage, how many sentences and article tones would differ without it.

    A stage matters only to sentences in which one of its rules changed something. Only these are rewritten
    without it and scored again; all other counts are those of the full run.
    """
    c = Corpus(spark, folder)
    rules = ordered_rules(c.rewrite_rules)
    names = R.stage_names(rules)
    stages = spark.createDataFrame([(n, *name) for n, name in enumerate(names)], "omitted int, stage_no int, stage string")
    prepared = saved_prepared(spark, folder).select("doc_id", "sentence_number", "body", "body_prepped")
    run = R.rewrite_hits_frame(prepared, "body", "run", rules)
    ids = [F.array(*[F.lit(r.rule_id).cast("bigint") for r in rules if (r.stage_no, r.stage) == name]) for name in names]
    active = F.array(*[F.when(F.arrays_overlap("run.hits", x), F.lit(n)) for n, x in enumerate(ids)]).cast("array<int>")
    sentences = run.select(*prepared.columns, F.explode(F.array_compact(active)).alias("omitted"))
    without = R.rewrite_without_frame(sentences, "body", "without", rules, "omitted").drop("body")
    versions = saved_step(without.where(F.col("without") != F.col("body_prepped")).drop("body_prepped"), "stage-versions")
    changed = versions.groupBy("omitted").agg(F.count("*").alias("sentences_changed"))

    # The full run's sentences and the changed ones are matched in one job, told apart by their key.
    full_key, key = F.struct("doc_id", F.lit(-1).alias("omitted")), F.struct("doc_id", "omitted")
    texts = prepared.select(full_key.alias("doc_id"), "sentence_number", "body_prepped").union(
        versions.select(key.alias("doc_id"), "sentence_number", F.col("without").alias("body_prepped")))
    kept = D.longest_matches(D.dictionary_matches(D.token_sequences(texts), c.category_dictionary))
    hits = saved_step(D.category_columns(kept, D.SENTENCE_KEY).select("doc_id.*", "sentence_number", *D.CATEGORIES), "stage-hits")
    full = hits.where("omitted = -1").drop("omitted")
    lost = versions.select("doc_id", "omitted", "sentence_number").join(full, D.SENTENCE_KEY)
    lost = lost.select("doc_id", "omitted", *[(-F.col(x)).alias(x) for x in D.CATEGORIES])
    moved = hits.where("omitted >= 0").drop("sentence_number").unionByName(lost)
    moved = moved.groupBy("doc_id", "omitted").agg(*[F.sum(x).alias(f"more_{x}") for x in D.CATEGORIES])

    words = prepared.groupBy("doc_id").agg(F.sum(T.count_pieces("body_prepped")).alias("total_words"))
    totals = full.groupBy("doc_id").agg(*[F.sum(x).alias(x) for x in D.CATEGORIES])
    tones = D.document_tone(words.join(totals, "doc_id", "left").fillna(0, D.CATEGORIES))
    tones = saved_step(tones.select("doc_id", "total_words", *D.CATEGORIES, F.col("tone_index").alias("tone_full")), "full-tone")
    places = F.array(*map(F.lit, range(len(names)))).cast("array<int>")
    each = tones.withColumn("omitted", F.explode(places)).join(moved, ["doc_id", "omitted"], "left")
    each = each.withColumns({x: F.col(x) + F.coalesce(f"more_{x}", F.lit(0)) for x in D.CATEGORIES})
    effects = D.document_tone(each).groupBy("omitted").agg(
        F.count_if(~F.col("tone_index").eqNullSafe(F.col("tone_full"))).alias("documents_changed"),
        F.count("tone_index").alias("n_tone_without"),
        F.avg("tone_index").alias("mean_tone_without"),
    )
    n, mean = tones.agg(F.count("tone_full"), F.avg("tone_full")).first()
    return (
        stages.join(changed, "omitted", "left").join(effects, "omitted", "left")
        .fillna(0, ["sentences_changed", "documents_changed", "n_tone_without"])
        .select("stage_no", "stage", "sentences_changed", "documents_changed", F.lit(n).cast("bigint").alias("n_tone_full"),
                "n_tone_without", F.lit(mean).cast("double").alias("mean_tone_full"), "mean_tone_without")
    )


def tone_document_scores_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the tone document scores and return them read back."""
    path = store.table_location(spark, "tone_document_scores", folder, root)
    return store.write_table(tone_document_scores(spark, folder), path)


def document_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Category and word totals per article."""
    return tone_document_scores(spark, folder).select(
        "doc_id", "country", *D.CATEGORIES, "total_words"
    )


def document_tone(spark: SparkSession, folder: str) -> DataFrame:
    """Shares and tone index per article."""
    return tone_document_scores(spark, folder).select("doc_id", "positive_share", "negative_share", "tone_index")


def group_mean_tone(spark: SparkSession, folder: str) -> DataFrame:
    """Mean defined tone per country with the count of all its articles."""
    return tone_document_scores(spark, folder).groupBy("country").agg(
        F.avg("tone_index").alias("mean_tone"), F.count("*").cast("bigint").alias("n_documents")
    )


def _tone_report(docs: DataFrame, group: str) -> DataFrame:
    n_tone = F.count("tone_index")
    return docs.groupBy(group).agg(
        F.avg("tone_index").alias("mean_tone"),
        F.count("*").cast("bigint").alias("n_documents"),
        n_tone.cast("bigint").alias("n_with_tone"),
        A.std_error("tone_index", n_tone).alias("std_error"),
    )


def tone_by_group(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Whole tone job: prepared sentences saved and reused, article tone, report and model."""
    c = Corpus(spark, folder)
    prepared = saved_prepared(spark, folder, root)
    docs = store.write_table(
        tone_of_prepared(prepared, c.category_dictionary, ["country"]).select(*TONE_DOC),
        store.table_location(spark, "tone_document_scores", folder, root),
    )
    report = A.with_total(_tone_report(docs, "country"), "n_documents", "total_documents").select(
        "country", "mean_tone", "n_documents", "n_with_tone", "std_error", "total_documents"
    )
    written = store.write_table(report, store.table_location(spark, "tone_group_report", folder, root))
    store.write_table(M.group_regression(docs, "tone_index", "country"),
                      store.table_location(spark, "tone_regression", folder, root))
    return written


def tone_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Article tone regressed on country, undefined tones skipped."""
    return M.group_regression(tone_document_scores(spark, folder), "tone_index", "country")


def tone_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit summary of article tone on country."""
    return M.model_fit(tone_document_scores(spark, folder), "tone_index", "country")


def category_totals_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, category totals and the share of hits that are negated."""
    sums = tone_document_scores(spark, folder).groupBy("country").agg(
        *[F.sum(x).cast("bigint").alias(x) for x in [*D.CATEGORIES, "total_words"]]
    )
    allc = F.col("positive") + F.col("negative") + F.col("neg_positive") + F.col("neg_negative")
    return sums.withColumn(
        "negated_share", F.when(allc > 0, (F.col("neg_positive") + F.col("neg_negative")) / allc)
    )


# ---------------------------------------------------------------- labelled corpus


def prepared_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """All sentences of the labelled corpus, rewritten; saved and reused while the inputs stay as they are.

    Words and phrases are matched in separate branches of a plan, which would otherwise rewrite the
    texts once for each.
    """

    def build() -> DataFrame:
        c = Corpus(spark, folder)
        s = G.sentences_boundary(c.bias_articles.where(F.col("text").isNotNull()), ["doc_id"])
        s = s.select("doc_id", "sentence_number", "sentence")
        rewritten = R.rewrite_frame(s, "sentence", "body_prepped", ordered_rules(c.rewrite_rules))
        return rewritten.select("doc_id", "sentence_number", "sentence", "body_prepped")

    path = store.table_location(spark, "prepared_labelled_sentences", folder)
    inputs = [table_path(folder, name) for name in ("bias_articles", "rewrite_rules")]
    return store.reuse_or_write(build, spark, path, inputs, text_rows=True)


def bias_document_tone(spark: SparkSession, folder: str) -> DataFrame:
    """Tone of every labelled article over all its sentences (no topic filter)."""
    c = Corpus(spark, folder)
    docs = tone_of_prepared(prepared_labelled(spark, folder), c.category_dictionary, []).select("doc_id", "tone_index")
    # Every labelled article with text is a document; one whose text yields no
    # sentence keeps a null tone. Ids are unique in the labelled corpus, so the
    # left join adds no rows.
    rows = c.bias_articles.where(F.col("text").isNotNull()).select("doc_id", "bias")
    return rows.join(docs, "doc_id", "left").select("doc_id", "bias", "tone_index")


def tone_by_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Tone of left against right outlets: regression on a left-bias indicator."""
    return M.indicator_regression(bias_document_tone(spark, folder), "tone_index", "bias", "left", "right", "left_bias")


def binary_regression(spark: SparkSession, folder: str, a: str = "left", b: str = "right") -> DataFrame:
    """Least squares of labelled-corpus tone on an a/b indicator."""
    return M.binary_regression(bias_document_tone(spark, folder), "tone_index", "bias", a, b)


def bias_tone_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tone, standard error and counts per bias label as stored."""
    return _tone_report(bias_document_tone(spark, folder), "bias").select(
        "bias", "n_documents", "n_with_tone", "mean_tone", "std_error"
    )


# ---------------------------------------------------------------- the user's own dictionary


def combined_dictionary(c: Corpus) -> DataFrame:
    """The dictionary, the topic keywords and the longer polarity words as one list of patterns.

    Polarity words keep their first and last two letters, so that other forms of a word count as well.
    """
    keyword = F.concat(F.when(F.col("match_kind") == "substring", "*").otherwise(""), "keyword", F.lit("*"))
    topics = c.topic_keywords.where(F.col("match_kind").isin("substring", "prefix")).select(F.col("topic").alias("category"), keyword.alias("pattern"))
    word = F.col("word")
    forms = c.polarity_lexicon.where((F.length(word) >= 5) & ~word.rlike(r"(?U)\s"))
    forms = forms.select(F.col("sentiment").alias("category"), F.concat(F.substring(word, 1, 2), F.lit("*"), F.right(word, F.lit(2))).alias("pattern"))
    return c.category_dictionary.select("category", "pattern").union(topics).union(forms)


def custom_dictionary_counts(spark: SparkSession, folder: str, dictionary: DataFrame | None = None) -> DataFrame:
    """How often each category of a dictionary occurs in each whole article.

    ``dictionary`` has ``category`` and ``pattern``; wildcards may stand anywhere in a word. A match inside a
    longer one, of whatever category, doesn't count. Articles without a match have no row.
    """
    c = Corpus(spark, folder)
    current = current_articles(c.articles, ["doc_id", "text"]).where(F.col("text").isNotNull() & T.has_content("text"))
    rows = saved_step(current.select("doc_id", T.tokens("text").alias("tokens")), "article-tokens")
    found = wildcard_matches(rows, combined_dictionary(c) if dictionary is None else dictionary, ["doc_id"])
    counts = D.longest_matches(found, ["doc_id"]).groupBy("doc_id", "category").agg(F.count("*").alias("n_matches"))
    totals = rows.select("doc_id", F.size("tokens").cast("bigint").alias("total_tokens"))
    return counts.join(totals, "doc_id").select("doc_id", "category", "n_matches", "total_tokens")
