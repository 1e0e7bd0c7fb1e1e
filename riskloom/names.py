"""Table and column names shared by all jobs."""

ID = "TransactionID"
LABEL = "isFraud"
SECONDS = "TransactionDT"
AMOUNT = "TransactionAmt"
PRODUCT = "ProductCD"
CARD = "card1"
NETWORK = "card4"
DEVICE = "DeviceKey"
POSTED_AT = "posted_at"
CAPTURED_AT = "captured_at"
PROBABILITY = "fraud_probability"

SPLITS = ("train", "test")
DATASETS = ("train_transaction", "train_identity", "test_transaction", "test_identity")
