"""Preparation of text corpora for language-model training: language labelling,
near-duplicate and passage removal, benchmark decontamination, packing, chat
formatting, web archives, page extraction, token counts and fingerprints."""
