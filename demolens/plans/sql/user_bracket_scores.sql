SELECT uid, bracket, score, votes FROM dec_scores
