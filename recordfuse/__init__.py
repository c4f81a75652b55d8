"""recordfuse: link and merge records that describe the same entities across messy sources.

The library is a set of DataFrame-to-DataFrame operators (normalise, clean, link, fuse,
profile, export) plus a company preset that builds one company table from directory
listings, social-network pages and website profiles. Everything runs as Spark jobs on
built-in expressions.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
