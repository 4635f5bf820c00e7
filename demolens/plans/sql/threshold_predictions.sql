SELECT uid, attribute, label, score, model FROM dec_kept
