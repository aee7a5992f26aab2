"""Game constants: a match has two sides of five heroes each."""

SIDES = ("radiant", "dire")
TEAM_SIZE = 5
DRAFT_SIZE = len(SIDES) * TEAM_SIZE

# Id 0 marks an empty slot. Models support hero ids in the range [0, NUM_HEROES).
PADDING_ID = 0
NUM_HEROES = 139
