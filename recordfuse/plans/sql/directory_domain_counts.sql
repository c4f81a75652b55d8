SELECT domain, number FROM d_counts
