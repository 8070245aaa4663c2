"""Training-data operators over tables of documents, web pages and
conversations: deduplication, filtering, extraction, decontamination,
mixing and formatting.  Nothing outside this subpackage imports it."""
