SELECT uid, bracket, score FROM dec_cs
