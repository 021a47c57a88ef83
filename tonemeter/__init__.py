"""tonemeter: lexicon-based sentiment analysis of large document tables on Spark.

Packages:

* ``sources``   — table readers with declared schemas; small reference tables.
* ``functions`` — column expressions for text (splitting, words, rewrite rules).
* ``operators`` — DataFrame-to-DataFrame steps: curation, sentences, lexicon
  matches, dictionary matches, scores, group statistics, regression.
* ``plans``     — whole analyses over a data folder, returning DataFrames and
  writing their tables.
* ``streaming`` — the feed scored and revised as Structured Streaming queries.
"""

__version__ = "0.1.0"
