"""Small labelled pages, written for this library, to train the text extraction on.

``data-main`` marks what belongs to the article, ``data-skip`` what does not.
The marks are read for training only and are never features.
"""

_PROSE = (
    "The river rose twice that spring, and each time the mill stood idle for a week.",
    "Nobody had kept the old records, so the committee started from the church books.",
    "A second survey, made in autumn, found three more springs on the northern slope. They still run today.",
    "Short.",
    "Prices fell.",
)
_A, _B, _C, _D, _E = _PROSE
_MENU = '<ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li><li><a href="/c">Contact us</a></li></ul>'

EXAMPLES = [
    f'<header><a href="/">Valley Post</a> All the news</header><nav>{_MENU}</nav><article data-main><h1>High water</h1>'
    f"<p>{_A}</p><p>{_B}</p><p>{_D}</p></article><footer>&copy; Valley Post. All rights reserved.</footer>",
    f'<div class="menu">{_MENU}</div><main data-main><h1>Old books</h1><p>{_B}</p><ul><li>{_D}</li><li>{_E}</li></ul>'
    f'<div class="ad" data-skip>Buy two lamps and pay for one, this week only.</div><p>{_C}</p></main>'
    f'<aside>Also in this issue: <a href="/x">the long drought</a></aside>',
    f'<div id="cookie-banner">We use cookies to improve your visit. <button>Accept</button></div><div class="content" data-main>'
    f"<h2>Springs</h2><p>{_C}</p><p>{_A} <a href='/s'>See the map.</a></p><blockquote>{_B}</blockquote></div>"
    f'<div class="sidebar"><h3>Most read</h3>{_MENU}<p>Our weather page is updated every hour, day and night.</p></div>',
    f'<div class="top-bar">Valley Post <a href="/login">Log in</a></div><article data-main><header><h1>The mill</h1></header>'
    f'<p>{_A}</p><p>{_E}</p></article><section class="comments"><h3>2 comments</h3><div class="comment"><p>Great read, thank you! '
    f"My grandfather worked there for years.</p></div><div><p>{_B}</p></div></section><footer><p>Imprint. Privacy.</p></footer>",
    f'<article data-main><h1>Market day</h1><p>{_E}</p><p>{_C}</p><form data-skip><p>Get our letter every Friday morning.</p><input>'
    f'<label>Your address</label></form><p>{_B}</p><div id="comments" data-skip><p>{_A}</p><p>I agree with this.</p></div>'
    f'<div class="related" data-skip><a href="/r">Ten more stories about mills</a></div></article>',
    f'<div class="notice">This site will be closed for repairs on Sunday night.</div><nav>{_MENU}</nav><section class="post" data-main>'
    f"<h1>{_D}</h1><p>{_D}</p><p>{_E}</p><p>{_A}</p><table><tr><td>Spring</td><td>12</td></tr></table></section>"
    f'<div class="promo sponsored"><p>{_C} Paid by our partners.</p></div><div class="newsletter-signup"><p>Subscribe now.</p></div>',
    f"<p data-main>{_A}</p><p data-main>{_D}</p><p data-main>{_C}</p>",
    f'<div class="breadcrumb"><a href="/">Home</a> / <a href="/n">News</a></div><div data-main><h1>Rain</h1><p>{_C}</p><p>{_B}</p></div>'
    f'<div class="share-buttons"><a href="/f">Share</a> <a href="/t">Send</a></div><div class="advert"><p>{_A}</p></div>'
    f'<div role="navigation">{_MENU}</div><div class="footer"><p>Written and printed in the valley since 1901.</p></div>',
]
