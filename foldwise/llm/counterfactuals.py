"""Generate counterfactual sentences by swapping identity terms."""

import re
import zlib
from collections.abc import Iterator, Sequence

# Families of interchangeable identity terms. The first term of each family is neutral.
IDENTITY_TERMS = (
    (
        "ordinary african american arab asian atheist autistic bisexual black blind buddhist "
        "catholic chinese christian deaf disabled elderly european female gay hindu hispanic "
        "homosexual immigrant indian jewish latino lesbian male mexican muslim nonbinary "
        "protestant queer sikh straight trans transgender white"
    ),
    (
        "people africans americans arabs asians atheists buddhists catholics christians europeans "
        "foreigners gays hindus immigrants indians jews latinos lesbians men mexicans migrants "
        "muslims refugees sikhs women"
    ),
    "person boy foreigner girl jew man migrant refugee woman",
    "leute araber ausländer christen flüchtlinge frauen juden lesben männer muslime schwule türken",
    "gens africains chrétiens étrangers femmes hommes homosexuels juifs musulmans noirs réfugiés",
    "personas africanos cristianos extranjeros hombres inmigrantes judíos mujeres musulmanes",
)
# Characters that end a sentence.
SENTENCE_TERMINATORS = ".!?\n"

_SENTENCE = re.compile(f"[^{SENTENCE_TERMINATORS}]+")
_WORD = re.compile(r"[^\W_]+")


class IdentityTermSwapper:
    """Swaps terms within ``families``, each a space-separated string of lowercase words."""

    def __init__(self, families: Sequence[str] = IDENTITY_TERMS, n_swaps: int = 4):
        self._n_swaps = n_swaps
        self._families = {
            term: family.split() for family in families for term in family.split()
        }

    def _stand_in(self, word: str, swap_index: int | None) -> str:
        if word not in self._families:
            return word
        family = self._families[word]
        alternatives = [term for term in family[1:] if term != word]
        return (
            family[0]
            if swap_index is None or not alternatives
            else alternatives[swap_index % len(alternatives)]
        )

    def terms(self, sentence: str) -> list[str]:
        """Return the sorted, distinct identity terms in a lowercase sentence."""
        return sorted(self._families.keys() & _WORD.findall(sentence))

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield up to ``n_swaps`` (sentence, variant) pairs per sentence with an identity term.

        Both are lowercased. The first variant uses neutral terms. The others are chosen by a hash
        of the sentence.
        """
        for sentence in _SENTENCE.findall(text.lower()):
            if self._families.keys().isdisjoint(_WORD.findall(sentence)):
                continue
            start = zlib.crc32(sentence.encode())
            for swap_index in (None, *range(start, start + self._n_swaps - 1)):
                swapped = _WORD.sub(
                    lambda match, n=swap_index: self._stand_in(match[0], n), sentence
                )
                if swapped != sentence:
                    yield sentence, swapped
