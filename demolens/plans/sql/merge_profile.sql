SELECT uid, attribute, label, source FROM dec_profile
