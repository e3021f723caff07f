"""Walk-forward training and evaluation of price-direction classifiers on the Gold layer."""
