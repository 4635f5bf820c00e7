SELECT period, bundle, bracket, rating FROM app_ratings
