SELECT uid, attribute, label, source, DATE '2025-12-01' AS period FROM dec_profile
