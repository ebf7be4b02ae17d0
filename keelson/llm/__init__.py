"""Operators that turn a document collection into training data for language models.

  exact_copies    group equal texts and keep one of each
  simhash         near-copy groups by SimHash fingerprints within a bit distance
  near_vectors    near-copy groups of embedding vectors by cosine
  url_templates   allow or block URLs by host rules and learned path templates
  licenses        find licence wording and name the licences
  toxicity        score texts after undoing disguised spelling
  ppm             score texts under a byte-context language model
  token_counts    count tokens under a unigram vocabulary
  mixing          repeat or thin out sources to reach target sizes
  packing         pack tokenised documents into fixed-length sequences
  language_id     predict the language of texts from letter profiles
  vector_codes    compress vectors to a few bytes by codebooks
  collocations    phrases whose words belong together, per language
  jobs            whole jobs, each ``job(spark, data_dir) -> DataFrame``
"""
