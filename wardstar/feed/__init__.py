"""Clean raw feed lines into admissions and profile the feed's contents."""
