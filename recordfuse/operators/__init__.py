"""DataFrame-to-DataFrame operators: normalise, clean, collapse copies, link, fuse, profile."""
