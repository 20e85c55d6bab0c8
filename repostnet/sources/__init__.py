"""Readers and writers: crawl files, typed tables, cluster lists, reports and stored state."""
