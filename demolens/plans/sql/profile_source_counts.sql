SELECT attribute, class, source, coverage FROM dec_counts
