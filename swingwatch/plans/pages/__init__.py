"""Names, view counts, links and rankings from a log of fetched web pages."""
