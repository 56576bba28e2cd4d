import pytest

# Short invented sentences that the tests build their texts from.
WORDS = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike november oscar papa".split()


@pytest.fixture(scope="session")
def sentence():
    """sentence(seed, n): n words picked by a fixed rule, different for every seed."""
    def make(seed, n):
        state, out = seed * 2654435761 + 1, []
        for _ in range(n):
            state = (state * 6364136223846793005 + 1442695040888963407) % (1 << 64)
            out.append(WORDS[state >> 60] + str((state >> 40) % 50))
        return " ".join(out)
    return make
