"""lexitally: word-frequency analytics over text corpora on Apache Spark.

The library turns a corpus folder (files that land, are replaced and deleted over time,
and the lines read from them) into word counts, rankings and reports. Every operator is
a function from DataFrame to DataFrame built on Spark's own operators, so the work is
partitioned, shuffled and optimised by Spark and grows with the cluster.

Main entry points:

* ``Corpus``: the folder at a time plus its cleaning rules; words, counts per file,
  per document and for the corpus.
* ``FrequencyReport``: the report job (corpus top k and one report per document).
* ``land_text_folder``: land a plain folder of text files and list files as tables.
"""

from lexitally.plans.corpus import Corpus
from lexitally.plans.report import FrequencyReport
from lexitally.sources.textfiles import land_text_folder

__version__ = "0.1.0"

__all__ = ["Corpus", "FrequencyReport", "land_text_folder", "__version__"]
