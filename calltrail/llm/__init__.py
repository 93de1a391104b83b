"""Jobs that prepare text for training language models: cleaning, de-duplication, decontamination, tokens, shards."""
