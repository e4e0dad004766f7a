"""DataFrame -> DataFrame building blocks.

runs       joined, typed and labelled runs shared by all features
returns    betting-return tables grouped by sire, jockey or horse
pace       running style, race pace, previous start and pattern scores
form       closing-time rank and wet-track aptitude
revisions  newest-wins merge of run record revisions
payouts    decoding payout slots and checking them against odds
quality    data-quality reports and quarantines
approx     approximate distinct counts and medians
"""
