"""Lake table maintenance: load history, compaction, vacuum and storage reports."""
