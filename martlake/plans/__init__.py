"""Multi-step batch jobs: shop validation and cleaning, exports, order-feed loads."""
