SELECT filename, uid FROM dec_members
