SELECT bracket, source, true_bracket, p * nj / nullif(t, 0) AS weight FROM dec_long
