SELECT bundle, bracket, rating FROM app_ratings WHERE file_name = 'acc_check_251231.tsv'
