"""scorewright: explainable credit-risk scoring on Spark.

Raw loan applications flow through Bronze, Silver and Gold layers. Silver
cleans and derives affordability and employment features, a configurable
additive scorecard ranks applicants, percentile cut-offs split them into
Low / Medium / High bands, back-tests check the bands against observed
defaults, and Gold publishes a star schema with portfolio reports on top.
Everything is expressed as DataFrame operations so Catalyst plans the work.
"""

__version__ = "0.1.0"
